WITH d AS (SELECT DISTINCT * FROM telco_customers),
k AS (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1),
c AS (SELECT d.* FROM d JOIN k USING (customerID)),
v AS (SELECT DISTINCT * FROM campaign_contacts WHERE campaign_id = 'RET-ALWAYS-ON'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY recorded_at DESC) AS r FROM v) WHERE r = 1),
kept AS (SELECT * FROM latest WHERE treated IN (0, 1) AND churned_90d IS NOT NULL),
firstc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY contacted_at, contact_id) AS r2 FROM kept) WHERE r2 = 1),
ut AS (SELECT f.customerID, f.contact_id, f.treated::INTEGER AS A, f.churned_90d::INTEGER AS Y,
              f.assignment_prob AS propensity, f.market_competition, f.contacted_at, c.Contract, c.MonthlyCharges,
              c.tenure, c.OnlineSecurity
       FROM firstc f JOIN c USING (customerID)),
x AS (SELECT customerID, tenure, market_competition AS cc,
             CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END AS m,
             CASE WHEN tenure IS NULL THEN NULL ELSE 0.3e0 * tenure / 60.0e0
                  + 0.4e0 * (CASE WHEN OnlineSecurity = 'No' THEN 1 ELSE 0 END)
                  + 0.3e0 * (1 - CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END) END AS u,
             CASE WHEN MonthlyCharges IS NULL THEN NULL WHEN MonthlyCharges < 50 THEN 1.5e0
                  WHEN MonthlyCharges > 80 THEN 0.3e0 ELSE 1.0e0 END AS e FROM ut),
l AS (SELECT customerID, CASE WHEN u IS NULL OR e IS NULL OR cc IS NULL OR tenure IS NULL THEN NULL ELSE
        -2.5e0 + 0.4e0 * u * (2 - m) + 0.3e0 * (CASE WHEN tenure < 12 THEN 1 ELSE 0 END) - 0.5e0 * cc
        - 0.3e0 * e * (1 + cc) + 0.2e0 * ln(tenure + 1.0e0) END AS logit FROM x),
r AS (SELECT *, row_number() OVER (ORDER BY logit DESC NULLS LAST, customerID) AS rk, count(*) OVER () AS n FROM l)
SELECT customerID, logit, (CASE WHEN rk * 100 <= 35 * n THEN 1 ELSE 0 END)::INTEGER AS flagged FROM r
