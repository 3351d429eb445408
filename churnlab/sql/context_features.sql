WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
f AS (SELECT customerID, tenure, MonthlyCharges,
        CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END AS m,
        CASE WHEN OnlineSecurity = 'No' THEN 1 ELSE 0 END AS sec FROM c)
SELECT customerID, m::INTEGER AS is_monthly_contract,
  CASE WHEN tenure IS NULL THEN NULL
       ELSE 0.3e0 * tenure / 60.0e0 + 0.4e0 * sec + 0.3e0 * (1 - m) END::DOUBLE AS usage_intensity,
  CASE WHEN MonthlyCharges IS NULL THEN NULL WHEN MonthlyCharges < 50 THEN 1.5e0
       WHEN MonthlyCharges > 80 THEN 0.3e0 ELSE 1.0e0 END::DOUBLE AS price_elasticity
FROM f
