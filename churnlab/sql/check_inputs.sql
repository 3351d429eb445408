WITH u AS (SELECT DISTINCT customerID FROM (SELECT DISTINCT ON (customerID, run_id, model) *
          FROM uplift_scores WHERE run_id = '2026-12-u1' AND model = 'dr_learner') WHERE tau_hat IS NOT NULL),
v AS (SELECT DISTINCT customerID FROM (SELECT DISTINCT ON (customerID, run_id, model) *
          FROM survival_scores WHERE run_id = '2026-12-s1' AND model = 'cox') WHERE predicted_clv IS NOT NULL),
n AS (SELECT (SELECT count(*) FROM u) AS nu, (SELECT count(*) FROM v) AS nv,
             (SELECT count(*) FROM u WHERE customerID NOT IN (SELECT customerID FROM v)) AS uo,
             (SELECT count(*) FROM v WHERE customerID NOT IN (SELECT customerID FROM u)) AS vo,
             (SELECT count(*) FROM u JOIN v USING (customerID)) AS ov)
SELECT 'uplift_rows' AS "check", CASE WHEN nu = 0 THEN 'error' ELSE 'ok' END AS severity, nu::BIGINT AS customers FROM n
UNION ALL SELECT 'clv_rows', CASE WHEN nv = 0 THEN 'error' ELSE 'ok' END, nv::BIGINT FROM n
UNION ALL SELECT 'uplift_without_clv', CASE WHEN uo > 0 THEN 'warning' ELSE 'ok' END, uo::BIGINT FROM n
UNION ALL SELECT 'clv_without_uplift', CASE WHEN vo > 0 THEN 'warning' ELSE 'ok' END, vo::BIGINT FROM n
UNION ALL SELECT 'overlap', CASE WHEN ov = 0 THEN 'error' ELSE 'ok' END, ov::BIGINT FROM n
