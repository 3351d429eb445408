WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
lab AS (SELECT customerID, CASE WHEN lower(trim(Churn)) = 'yes' THEN 1 ELSE 0 END AS E,
               coalesce(tenure, 0) AS T FROM c WHERE tenure IS NULL OR tenure >= 0),
s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM survival_scores),
sr AS (SELECT lab.*, s.run_id, s.model, s.risk_score, s.survival_6m FROM lab JOIN s USING (customerID)),
p AS (SELECT i.run_id, i.model, count(*)::BIGINT AS pairs,
             count(*) FILTER (WHERE i.risk_score > j.risk_score)::BIGINT AS concordant,
             count(*) FILTER (WHERE i.risk_score = j.risk_score)::BIGINT AS tied
      FROM sr i JOIN sr j ON i.run_id = j.run_id AND i.model = j.model
      WHERE i.E = 1 AND (i.T < j.T OR (i.T = j.T AND j.E = 0))
        AND i.risk_score IS NOT NULL AND j.risk_score IS NOT NULL
      GROUP BY i.run_id, i.model),
g AS (SELECT DISTINCT run_id, model FROM sr)
SELECT g.run_id, g.model, coalesce(pairs, 0)::BIGINT AS pairs, coalesce(concordant, 0)::BIGINT AS concordant,
       coalesce(tied, 0)::BIGINT AS tied,
       CASE WHEN pairs > 0 THEN (concordant + 0.5e0 * tied) / pairs END AS c_index
FROM g LEFT JOIN p USING (run_id, model)
