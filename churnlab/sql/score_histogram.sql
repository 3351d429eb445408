WITH s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM survival_scores
           WHERE run_id = '2026-12-s1' AND model = 'cox'),
v AS (SELECT predicted_clv AS x FROM s WHERE predicted_clv IS NOT NULL),
r0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5e0 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5e0 ELSE hi0 END AS hi FROM r0),
w AS (SELECT lo, (hi - lo) / 50.0e0 AS width FROM r),
b AS (SELECT least(floor((x - lo) / width)::INTEGER, 49) AS bin FROM v, w),
g AS (SELECT range::INTEGER AS bin FROM range(50))
SELECT g.bin, lo + g.bin * width AS lower, lo + g.bin * width + width AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS customers
FROM g, w
