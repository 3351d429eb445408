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
q AS (SELECT model, list_sort(list_distinct(quantile_cont(tau_hat, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
      FROM ev GROUP BY model),
b AS (SELECT ev.*, len(list_filter(edges[2:len(edges) - 1], lambda x: tau_hat > x))::INTEGER AS bin
      FROM ev JOIN q USING (model)),
p AS (SELECT model, bin, count(*)::BIGINT AS n, avg(tau_hat) AS mean_pred, avg(g) AS mean_gain
      FROM b GROUP BY model, bin),
cr AS (SELECT model, corr(mean_pred, mean_gain) AS corr FROM p GROUP BY model)
SELECT p.model, p.bin, p.n, p.mean_pred, p.mean_gain, cr.corr FROM p JOIN cr USING (model)
