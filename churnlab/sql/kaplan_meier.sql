WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
lab AS (SELECT customerID, CASE WHEN lower(trim(Churn)) = 'yes' THEN 1 ELSE 0 END AS E,
               coalesce(tenure, 0) AS T FROM c WHERE tenure IS NULL OR tenure >= 0),
s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM survival_scores),
sr AS (SELECT lab.*, s.run_id, s.model, s.risk_score, s.survival_6m FROM lab JOIN s USING (customerID)),
r AS (SELECT *, row_number() OVER (ORDER BY risk_score, customerID) AS rk, count(*) OVER () AS n
      FROM sr WHERE run_id = '2026-12-s1' AND model = 'cox'),
b AS (SELECT *, CASE WHEN n = 1 THEN 0 ELSE greatest(0, ceil((rk - 1) * 10 / (n - 1)) - 1) END::INTEGER AS decile FROM r),
per AS (SELECT decile, T AS t, count(*) AS nt, count(*) FILTER (WHERE E = 1) AS events FROM b GROUP BY decile, T),
ar AS (SELECT *, sum(nt) OVER (PARTITION BY decile ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM per)
SELECT decile, t::INTEGER AS t, at_risk::BIGINT AS at_risk, events::BIGINT AS events,
       product(1.0e0 - events / at_risk) OVER (PARTITION BY decile ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM ar
