WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
v0 AS (SELECT DISTINCT ON (customerID, run_id, model) customerID, predicted_clv FROM survival_scores
       WHERE run_id = '2026-12-s1' AND model = 'cox'),
u0 AS (SELECT DISTINCT ON (customerID, run_id, model) customerID, tau_hat FROM uplift_scores
       WHERE run_id = '2026-12-u1' AND model = 'dr_learner'),
en AS (SELECT c.customerID, coalesce(v0.predicted_clv, 0.0e0) AS clv, coalesce(u0.tau_hat, 0.0e0) AS tau_hat
       FROM c LEFT JOIN v0 USING (customerID) LEFT JOIN u0 USING (customerID)),
r AS (SELECT customerID, clv * tau_hat AS iv,
             row_number() OVER (ORDER BY clv * tau_hat DESC, customerID) AS pos,
             sum(clv * tau_hat) OVER (ORDER BY clv * tau_hat DESC, customerID
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM en),
t AS (SELECT count(*) AS n, sum(abs(iv)) AS a, sum(iv) AS s FROM r),
pct AS (SELECT range::INTEGER AS percent FROM range(1, 101)),
g AS (SELECT percent, ceil(percent * n / 100.0e0)::BIGINT AS reached, a, s FROM pct, t)
SELECT g.percent, g.reached, coalesce(r.cum, 0.0e0) AS captured,
       CASE WHEN a <> 0 THEN coalesce(r.cum, 0.0e0) / a END AS share,
       CASE WHEN a <> 0 THEN g.percent / 100.0e0 * (s / a) END AS random_share,
       g.reached * 5.0e0 <= 50000 AS within_budget
FROM g LEFT JOIN r ON r.pos = g.reached
