WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
v AS (SELECT DISTINCT * FROM campaign_contacts WHERE campaign_id = 'RET-ALWAYS-ON'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY recorded_at DESC) AS r FROM v) WHERE r = 1),
kept AS (SELECT * FROM latest WHERE treated IN (0, 1) AND churned_90d IS NOT NULL),
firstc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY contacted_at, contact_id) AS r2 FROM kept) WHERE r2 = 1),
ut AS (SELECT f.customerID, f.contact_id, f.treated::INTEGER AS A, f.churned_90d::INTEGER AS Y,
              f.assignment_prob AS propensity, f.market_competition, c.Contract, c.MonthlyCharges,
              c.tenure, c.OnlineSecurity
       FROM firstc f JOIN c USING (customerID)),
us AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM uplift_scores WHERE run_id = '2026-12-u1'),
ev AS (SELECT ut.customerID, us.model, us.tau_hat,
              (1 - A) * Y / (1.0e0 - propensity) - A * Y / propensity AS g
       FROM ut JOIN us USING (customerID)
       WHERE us.tau_hat IS NOT NULL AND propensity > 0 AND propensity < 1),
vc AS (SELECT DISTINCT ON (customerID, run_id, model) customerID, predicted_clv AS clv FROM survival_scores
       WHERE run_id = '2026-12-s1' AND model = 'cox'),
evc AS (SELECT ev.*, vc.clv FROM ev JOIN vc USING (customerID) WHERE vc.clv IS NOT NULL),
w AS (SELECT customerID, model AS curve, tau_hat AS score, clv * greatest(g, 0.0e0) AS w FROM evc
      UNION ALL SELECT customerID, 'perfect', clv * greatest(g, 0.0e0), clv * greatest(g, 0.0e0) FROM evc WHERE model = 'dr_learner'),
r AS (SELECT curve, row_number() OVER (PARTITION BY curve ORDER BY score DESC, customerID) AS pos,
             sum(w) OVER (PARTITION BY curve ORDER BY score DESC, customerID
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM w),
t AS (SELECT curve, count(*) AS n, sum(w) AS tot FROM w GROUP BY curve),
pct AS (SELECT range::INTEGER AS percent FROM range(1, 101)),
g AS (SELECT t.curve, percent, ceil(percent * n / 100.0e0)::BIGINT AS targeted, tot FROM t, pct),
m AS (SELECT g.curve, g.percent, g.targeted, coalesce(r.cum, 0.0e0) AS captured,
             CASE WHEN tot <> 0 THEN coalesce(r.cum, 0.0e0) / tot END AS share, tot
      FROM g LEFT JOIN r ON r.curve = g.curve AND r.pos = g.targeted)
SELECT curve, percent, targeted, captured, share FROM m
