WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
v AS (SELECT DISTINCT * FROM campaign_contacts WHERE campaign_id = 'RET-ALWAYS-ON'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY recorded_at DESC) AS r FROM v) WHERE r = 1),
kept AS (SELECT * FROM latest WHERE treated IN (0, 1) AND churned_90d IS NOT NULL),
firstc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY contacted_at, contact_id) AS r2 FROM kept) WHERE r2 = 1),
ut AS (SELECT f.customerID, f.contact_id, f.treated::INTEGER AS A, f.churned_90d::INTEGER AS Y,
              f.assignment_prob AS propensity, f.market_competition, c.Contract, c.MonthlyCharges,
              c.tenure, c.OnlineSecurity
       FROM firstc f JOIN c USING (customerID)),
x AS (SELECT customerID, tenure, market_competition AS cc, MonthlyCharges,
             CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END AS m,
             CASE WHEN tenure IS NULL THEN NULL ELSE 0.3e0 * tenure / 60.0e0
                  + 0.4e0 * (CASE WHEN OnlineSecurity = 'No' THEN 1 ELSE 0 END)
                  + 0.3e0 * (1 - CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END) END AS u,
             CASE WHEN MonthlyCharges IS NULL THEN NULL WHEN MonthlyCharges < 50 THEN 1.5e0
                  WHEN MonthlyCharges > 80 THEN 0.3e0 ELSE 1.0e0 END AS e FROM ut),
y AS (SELECT *, CASE WHEN tenure IS NULL OR MonthlyCharges IS NULL THEN NULL
                     ELSE greatest(100.0e0 + 3.0e0 * tenure + 2.0e0 * MonthlyCharges, 50.0e0) END AS v,
             CASE WHEN tenure IS NULL OR u IS NULL OR e IS NULL THEN NULL ELSE
               least(greatest(0.05e0 + 0.02e0 * (CASE WHEN tenure < 12 THEN 1 ELSE 0 END) + 0.03e0 * m
                              + 0.01e0 * (1.0e0 - u) + 0.02e0 * e, 0.01e0), 0.30e0) END AS bcp FROM x),
q AS (SELECT quantile_cont(v, 0.3) AS q30, quantile_cont(v, 0.8) AS q80 FROM y),
z AS (SELECT y.*, CASE WHEN v IS NULL OR tenure IS NULL OR u IS NULL OR cc IS NULL THEN NULL ELSE
        least(greatest((CASE WHEN cc > 0.7 AND m = 1 THEN -0.02e0
                             WHEN tenure > 48 AND u > 0.7 THEN -0.03e0
                             WHEN v <= q30 THEN 0.03e0
                             WHEN v >= q30 AND v <= q80 AND u >= 0.3 THEN 0.08e0
                             WHEN v > q80 THEN (CASE WHEN tenure < 24 THEN 0.22e0 ELSE 0.12e0 END)
                             ELSE 0.0e0 END) / (1.0e0 + 0.02e0 * tenure), -0.08e0), 0.28e0) END AS effect
      FROM y, q)
SELECT customerID, effect, bcp AS base_churn_probability,
       CASE WHEN bcp IS NULL OR effect IS NULL THEN NULL
            ELSE least(greatest(bcp * (1.0e0 - effect), 0.001e0), 0.999e0) END AS treated_risk
FROM z
