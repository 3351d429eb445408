WITH v AS (SELECT DISTINCT * FROM campaign_contacts),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY recorded_at DESC) AS r FROM v) WHERE r = 1),
k AS (SELECT * FROM latest WHERE treated IN (0, 1) AND churned_90d IS NOT NULL AND assignment_prob IS NOT NULL)
SELECT campaign_id, min(assignment_prob) AS "min", max(assignment_prob) AS "max",
  100.0e0 * avg(CASE WHEN assignment_prob < 0.05 THEN 1.0e0 ELSE 0.0e0 END) AS pct_below,
  100.0e0 * avg(CASE WHEN assignment_prob > 0.95 THEN 1.0e0 ELSE 0.0e0 END) AS pct_above,
  min(assignment_prob) >= 0.05 AND max(assignment_prob) <= 0.95 AS is_valid
FROM k GROUP BY campaign_id
