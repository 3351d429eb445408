WITH s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM uplift_scores WHERE run_id = '2026-12-u1'),
p AS (SELECT customerID,
        max(tau_hat) FILTER (WHERE model = 's_learner') AS s,
        max(tau_hat) FILTER (WHERE model = 'dr_learner') AS dr
      FROM s WHERE tau_hat IS NOT NULL GROUP BY customerID)
SELECT customerID, (0.3e0 * s + 0.7e0 * dr) / (0.3e0 + 0.7e0) AS tau_hat
FROM p WHERE s IS NOT NULL AND dr IS NOT NULL
