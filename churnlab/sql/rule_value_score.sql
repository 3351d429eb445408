WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID))
SELECT customerID,
  CASE WHEN tenure IS NULL OR MonthlyCharges IS NULL THEN NULL
       ELSE greatest(100.0e0 + 3.0e0 * tenure + 2.0e0 * MonthlyCharges, 50.0e0) END::DOUBLE AS value
FROM c
