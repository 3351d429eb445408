WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
lab AS (SELECT customerID, CASE WHEN lower(trim(Churn)) = 'yes' THEN 1 ELSE 0 END AS E,
               coalesce(tenure, 0) AS T FROM c WHERE tenure IS NULL OR tenure >= 0),
s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM survival_scores),
sr AS (SELECT lab.*, s.run_id, s.model, s.risk_score, s.survival_6m FROM lab JOIN s USING (customerID)),
h AS (SELECT sr.*, hz.horizon, CASE WHEN T <= hz.horizon AND E = 1 THEN 1 ELSE 0 END AS y
      FROM sr, (VALUES (6), (12), (18)) AS hz(horizon) WHERE risk_score IS NOT NULL),
cnt AS (SELECT run_id, model, horizon, count(*) FILTER (WHERE y = 1) AS positives,
               count(*) FILTER (WHERE y = 0) AS negatives FROM h GROUP BY run_id, model, horizon),
w AS (SELECT a.run_id, a.model, a.horizon,
             sum(CASE WHEN a.risk_score > b.risk_score THEN 1.0e0 WHEN a.risk_score = b.risk_score THEN 0.5e0 ELSE 0.0e0 END) AS wins
      FROM h a JOIN h b ON a.run_id = b.run_id AND a.model = b.model AND a.horizon = b.horizon
      WHERE a.y = 1 AND b.y = 0 GROUP BY a.run_id, a.model, a.horizon)
SELECT run_id, model, horizon::INTEGER AS horizon, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives::DOUBLE * negatives) END AS auc
FROM cnt LEFT JOIN w USING (run_id, model, horizon)
