WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
f AS (SELECT customerID, tenure,
        CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END AS m,
        CASE WHEN tenure IS NULL THEN NULL ELSE 0.3e0 * tenure / 60.0e0
             + 0.4e0 * (CASE WHEN OnlineSecurity = 'No' THEN 1 ELSE 0 END)
             + 0.3e0 * (1 - CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END) END AS u,
        CASE WHEN MonthlyCharges IS NULL THEN NULL WHEN MonthlyCharges < 50 THEN 1.5e0
             WHEN MonthlyCharges > 80 THEN 0.3e0 ELSE 1.0e0 END AS e FROM c)
SELECT customerID,
  CASE WHEN tenure IS NULL OR u IS NULL OR e IS NULL THEN NULL ELSE
    least(greatest(0.05e0 + 0.02e0 * (CASE WHEN tenure < 12 THEN 1 ELSE 0 END) + 0.03e0 * m
                   + 0.01e0 * (1.0e0 - u) + 0.02e0 * e, 0.01e0), 0.30e0) END::DOUBLE
    AS base_churn_probability
FROM f
