WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM survival_scores
      WHERE run_id = '2026-12-s1' AND model = 'cox'),
r AS (SELECT s.survival_6m * c.MonthlyCharges * 6.0e0 AS a, s.predicted_clv AS p
      FROM s JOIN c USING (customerID)),
v AS (SELECT * FROM r WHERE a IS NOT NULL AND p IS NOT NULL),
m AS (SELECT avg(a) AS ma FROM v)
SELECT count(*)::BIGINT AS n, avg(abs(a - p)) AS mae,
  CASE WHEN sum((a - ma) * (a - ma)) > 0 THEN 1 - sum((a - p) * (a - p)) / sum((a - ma) * (a - ma)) END AS r2,
  avg(abs(a - p) / greatest(abs(a), 2.220446049250313e-16)) AS mape,
  avg(a) AS mean_actual, avg(p) AS mean_predicted
FROM v, m
