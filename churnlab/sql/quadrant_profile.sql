WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM survival_scores
      WHERE run_id = '2026-12-s1' AND model = 'cox'),
vr AS (SELECT s.customerID, s.risk_score, s.predicted_clv, c.Churn FROM s JOIN c USING (customerID)),
md AS (SELECT quantile_cont(risk_score, 0.5) AS mr, quantile_cont(predicted_clv, 0.5) AS mv FROM vr),
qd AS (SELECT customerID, risk_score AS risk, predicted_clv AS clv, Churn,
         CASE WHEN risk_score IS NULL OR predicted_clv IS NULL THEN 'Uncategorized'
              WHEN risk_score > mr AND predicted_clv >= mv THEN 'At-Risk High-Value'
              WHEN risk_score > mr THEN 'High-Risk Low-Value'
              WHEN predicted_clv >= mv THEN 'Stable Value'
              ELSE 'Safe Low-Value' END AS segment FROM vr, md)
SELECT segment, count(*)::BIGINT AS customers, avg(clv) AS mean_clv,
       avg(CASE WHEN lower(trim(Churn)) = 'yes' THEN 1.0e0 ELSE 0.0e0 END) AS churn_rate
FROM qd GROUP BY segment
