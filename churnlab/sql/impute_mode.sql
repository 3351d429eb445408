WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
s AS (
  SELECT 'gender' AS col, gender AS level FROM c
UNION ALL
  SELECT 'Partner' AS col, Partner AS level FROM c
UNION ALL
  SELECT 'Dependents' AS col, Dependents AS level FROM c
UNION ALL
  SELECT 'PhoneService' AS col, PhoneService AS level FROM c
UNION ALL
  SELECT 'MultipleLines' AS col, MultipleLines AS level FROM c
UNION ALL
  SELECT 'InternetService' AS col, InternetService AS level FROM c
UNION ALL
  SELECT 'OnlineSecurity' AS col, OnlineSecurity AS level FROM c
UNION ALL
  SELECT 'OnlineBackup' AS col, OnlineBackup AS level FROM c
UNION ALL
  SELECT 'DeviceProtection' AS col, DeviceProtection AS level FROM c
UNION ALL
  SELECT 'TechSupport' AS col, TechSupport AS level FROM c
UNION ALL
  SELECT 'StreamingTV' AS col, StreamingTV AS level FROM c
UNION ALL
  SELECT 'StreamingMovies' AS col, StreamingMovies AS level FROM c
UNION ALL
  SELECT 'Contract' AS col, Contract AS level FROM c
UNION ALL
  SELECT 'PaperlessBilling' AS col, PaperlessBilling AS level FROM c
UNION ALL
  SELECT 'PaymentMethod' AS col, PaymentMethod AS level FROM c
),
counts AS (SELECT col, level, count(*) AS n FROM s WHERE level IS NOT NULL GROUP BY col, level),
ranked AS (SELECT col, level, row_number() OVER (PARTITION BY col ORDER BY n DESC, level COLLATE "binary" ASC) AS r FROM counts),
nulls AS (SELECT col, count(*) FILTER (WHERE level IS NULL)::BIGINT AS filled FROM s GROUP BY col)
SELECT nulls.col AS "column", ranked.level AS mode, nulls.filled
FROM nulls LEFT JOIN ranked ON ranked.col = nulls.col AND ranked.r = 1
