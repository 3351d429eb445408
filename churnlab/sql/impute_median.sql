WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID))
SELECT 'MonthlyCharges' AS "column", quantile_cont(MonthlyCharges::DOUBLE, 0.5)::DOUBLE AS median,
       count(*) FILTER (WHERE MonthlyCharges IS NULL)::BIGINT AS filled FROM c
UNION ALL
SELECT 'SeniorCitizen', quantile_cont(SeniorCitizen::DOUBLE, 0.5)::DOUBLE,
       count(*) FILTER (WHERE SeniorCitizen IS NULL)::BIGINT FROM c
UNION ALL
SELECT 'tenure', quantile_cont(tenure::DOUBLE, 0.5)::DOUBLE,
       count(*) FILTER (WHERE tenure IS NULL)::BIGINT FROM c
