WITH s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM uplift_scores WHERE run_id = '2026-12-u1'),
k AS (SELECT * FROM s WHERE tau_hat IS NOT NULL),
a AS (SELECT model, count(*)::BIGINT AS n,
        avg(CASE WHEN tau_hat > 0 THEN 1.0e0 ELSE 0.0e0 END) AS positive_share,
        avg(CASE WHEN tau_hat < 0 THEN 1.0e0 ELSE 0.0e0 END) AS negative_share,
        avg(CASE WHEN tau_hat = 0 THEN 1.0e0 ELSE 0.0e0 END) AS zero_share,
        min(tau_hat) AS "min", max(tau_hat) AS "max", avg(tau_hat) AS mean,
        CASE WHEN count(*) >= 2 THEN stddev_samp(tau_hat) END AS std
      FROM k GROUP BY model)
SELECT *, CASE WHEN std IS NOT NULL AND std <> 0 THEN mean / std END AS signal,
       abs(CASE WHEN std IS NOT NULL AND std <> 0 THEN mean / std END) < 0.2 AS weak FROM a
