WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
v AS (SELECT DISTINCT * FROM campaign_contacts WHERE campaign_id = 'RET-ALWAYS-ON'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY recorded_at DESC) AS r FROM v) WHERE r = 1),
kept AS (SELECT * FROM latest WHERE treated IN (0, 1) AND churned_90d IS NOT NULL),
firstc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY contacted_at, contact_id) AS r2 FROM kept) WHERE r2 = 1),
ut AS (SELECT f.customerID, f.contact_id, f.treated::INTEGER AS A, f.churned_90d::INTEGER AS Y,
              f.assignment_prob AS propensity, f.market_competition, f.contacted_at, c.Contract, c.MonthlyCharges,
              c.tenure, c.OnlineSecurity
       FROM firstc f JOIN c USING (customerID)),
us AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM uplift_scores WHERE run_id = '2026-12-u1'),
ev AS (SELECT ut.customerID, us.model, us.tau_hat,
              (1 - A) * Y / (1.0e0 - propensity) - A * Y / propensity AS g
       FROM ut JOIN us USING (customerID)
       WHERE us.tau_hat IS NOT NULL AND propensity > 0 AND propensity < 1),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY tau_hat DESC, customerID) AS rp,
             row_number() OVER (PARTITION BY model ORDER BY g DESC, customerID) AS rg,
             count(*) OVER (PARTITION BY model) AS n FROM ev),
a AS (SELECT model, floor(max(n) / 5)::BIGINT AS k,
             count(*) FILTER (WHERE rp <= floor(n / 5) AND rg <= floor(n / 5))::BIGINT AS overlap FROM r GROUP BY model)
SELECT model, k, overlap, CASE WHEN k > 0 THEN 100.0e0 * overlap / k END AS overlap_pct FROM a
