WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
v0 AS (SELECT DISTINCT ON (customerID, run_id, model) customerID, predicted_clv FROM survival_scores
       WHERE run_id = '2026-12-s1' AND model = 'cox'),
u0 AS (SELECT DISTINCT ON (customerID, run_id, model) customerID, tau_hat FROM uplift_scores
       WHERE run_id = '2026-12-u1' AND model = 'dr_learner'),
en AS (SELECT c.customerID, coalesce(v0.predicted_clv, 0.0e0) AS clv, coalesce(u0.tau_hat, 0.0e0) AS tau_hat
       FROM c LEFT JOIN v0 USING (customerID) LEFT JOIN u0 USING (customerID))
SELECT customerID, clv, tau_hat,
  CASE WHEN clv > 0 AND clv <= 200 THEN 'new' WHEN clv > 200 AND clv <= 400 THEN 'mid'
       WHEN clv > 400 THEN 'long' ELSE 'Generic' END AS segment FROM en
