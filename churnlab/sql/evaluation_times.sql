WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
lab AS (SELECT CASE WHEN lower(trim(Churn)) = 'yes' THEN 1 ELSE 0 END AS E, coalesce(tenure, 0) AS T
        FROM c WHERE tenure IS NULL OR tenure >= 0),
ev AS (SELECT T::DOUBLE AS t FROM lab WHERE E = 1),
info AS (SELECT (SELECT count(*) FROM ev) AS k, (SELECT max(T) FROM lab) AS tmax),
pts AS (SELECT unnest(quantile_cont(t, [0.05, 0.11428571428571428, 0.17857142857142858, 0.24285714285714285, 0.30714285714285716, 0.37142857142857144, 0.4357142857142857, 0.5, 0.5642857142857143, 0.6285714285714286, 0.692857142857143, 0.7571428571428571, 0.8214285714285714, 0.8857142857142857, 0.95])) AS v FROM ev),
raw AS (SELECT v FROM pts, info WHERE k >= 15 UNION ALL SELECT DISTINCT t FROM ev, info WHERE k < 15)
SELECT DISTINCT least(greatest(v, 0.0e0), tmax - 0.00001e0) AS t FROM raw, info
