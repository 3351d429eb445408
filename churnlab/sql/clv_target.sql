WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
s AS (SELECT DISTINCT ON (customerID, run_id, model) * FROM survival_scores
      WHERE run_id = '2026-12-s1' AND model = 'cox')
SELECT s.customerID, s.survival_6m, c.MonthlyCharges,
       s.survival_6m * c.MonthlyCharges * 6.0e0 AS actual_clv
FROM s JOIN c USING (customerID)
