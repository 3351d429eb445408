WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
ctx AS (SELECT customerID, tenure,
        CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END AS m,
        CASE WHEN tenure IS NULL THEN NULL ELSE 0.3e0 * tenure / 60.0e0
             + 0.4e0 * (CASE WHEN OnlineSecurity = 'No' THEN 1 ELSE 0 END)
             + 0.3e0 * (1 - CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END) END AS u,
        CASE WHEN MonthlyCharges IS NULL THEN NULL WHEN MonthlyCharges < 50 THEN 1.5e0
             WHEN MonthlyCharges > 80 THEN 0.3e0 ELSE 1.0e0 END AS e FROM c),
base AS (SELECT customerID, CASE WHEN tenure IS NULL OR u IS NULL OR e IS NULL THEN NULL ELSE
    least(greatest(0.05e0 + 0.02e0 * (CASE WHEN tenure < 12 THEN 1 ELSE 0 END) + 0.03e0 * m
                   + 0.01e0 * (1.0e0 - u) + 0.02e0 * e, 0.01e0), 0.30e0) END AS bcp FROM ctx),
u0 AS (SELECT DISTINCT ON (customerID, run_id, model) customerID, tau_hat, tau_se FROM uplift_scores
       WHERE run_id = '2026-12-u1' AND model = 'dr_learner'),
v0 AS (SELECT DISTINCT ON (customerID, run_id, model) customerID, predicted_clv AS clv FROM survival_scores
       WHERE run_id = '2026-12-s1' AND model = 'cox'),
j AS (SELECT u0.customerID, u0.tau_hat, u0.tau_se, v0.clv FROM u0 JOIN v0 USING (customerID)
      WHERE u0.tau_hat IS NOT NULL AND v0.clv IS NOT NULL AND u0.tau_hat >= 0.005),
b AS (SELECT j.customerID, CASE WHEN base.bcp IS NULL THEN j.tau_hat ELSE least(j.tau_hat, base.bcp) END AS tau_hat,
             j.tau_se, j.clv FROM j LEFT JOIN base USING (customerID)),
seg AS (SELECT *, CASE WHEN clv > 0 AND clv <= 200 THEN 'new' WHEN clv > 200 AND clv <= 400 THEN 'mid'
                       WHEN clv > 400 THEN 'long' END AS tenure_segment,
               CASE WHEN clv > 0 AND clv <= 200 THEN 10.0e0 WHEN clv > 200 AND clv <= 400 THEN 8.0e0
                    ELSE 5.0e0 END AS treatment_cost FROM b),
cand AS (SELECT customerID, tau_hat, clv, tenure_segment, treatment_cost, tau_hat * clv AS incremental_value,
                tau_hat * clv / treatment_cost AS bang_per_buck, tau_se FROM seg),
t AS (SELECT coalesce(sum(incremental_value), 0.0e0) AS total_value FROM cand)
SELECT 50000.0e0 AS budget, total_value, total_value / 0.15e0 AS threshold,
       50000.0e0 > total_value / 0.15e0 AS warn, total_value * 0.2e0 AS suggested_budget FROM t
