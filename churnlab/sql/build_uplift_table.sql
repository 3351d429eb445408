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
       FROM firstc f JOIN c USING (customerID))
SELECT customerID, contact_id, A, Y, propensity, market_competition, contacted_at, Contract, MonthlyCharges FROM ut
