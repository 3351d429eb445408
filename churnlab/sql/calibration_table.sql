WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
lab AS (SELECT customerID, CASE WHEN lower(trim(Churn)) = 'yes' THEN 1 ELSE 0 END AS E,
               coalesce(tenure, 0) AS T FROM c WHERE tenure IS NULL OR tenure >= 0),
s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM survival_scores),
sr AS (SELECT lab.*, s.run_id, s.model, s.risk_score, s.survival_6m FROM lab JOIN s USING (customerID)),
v AS (SELECT *, 1.0e0 - survival_6m AS pred, CASE WHEN T <= 6 AND E = 1 THEN 1 ELSE 0 END AS obs
      FROM sr WHERE survival_6m IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY pred, customerID) AS rk,
             count(*) OVER (PARTITION BY run_id, model) AS n FROM v),
b AS (SELECT *, CASE WHEN n = 1 THEN 0 ELSE greatest(0, ceil((rk - 1) * 10 / (n - 1)) - 1) END::INTEGER AS bin FROM r)
SELECT run_id, model, bin, avg(pred) AS pred_mean, avg(obs::DOUBLE) AS obs_rate, count(*)::BIGINT AS n
FROM b GROUP BY run_id, model, bin
