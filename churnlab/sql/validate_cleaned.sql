WITH t AS (SELECT *, CASE WHEN lower(trim(Churn)) = 'yes' THEN 1 ELSE 0 END AS E,
                  coalesce(tenure, 0) AS T FROM telco_customers)
SELECT "column", rule, failures::BIGINT AS failures, failures = 0 AS passed FROM (
  SELECT 'customerID' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE customerID IS NULL) AS failures FROM t
  UNION ALL SELECT 'gender', 'not_null', count(*) FILTER (WHERE gender IS NULL) FROM t
  UNION ALL SELECT 'SeniorCitizen', 'not_null', count(*) FILTER (WHERE SeniorCitizen IS NULL) FROM t
  UNION ALL SELECT 'Partner', 'not_null', count(*) FILTER (WHERE Partner IS NULL) FROM t
  UNION ALL SELECT 'Dependents', 'not_null', count(*) FILTER (WHERE Dependents IS NULL) FROM t
  UNION ALL SELECT 'tenure', 'not_null', count(*) FILTER (WHERE tenure IS NULL) FROM t
  UNION ALL SELECT 'PhoneService', 'not_null', count(*) FILTER (WHERE PhoneService IS NULL) FROM t
  UNION ALL SELECT 'InternetService', 'not_null', count(*) FILTER (WHERE InternetService IS NULL) FROM t
  UNION ALL SELECT 'Contract', 'not_null', count(*) FILTER (WHERE Contract IS NULL) FROM t
  UNION ALL SELECT 'PaperlessBilling', 'not_null', count(*) FILTER (WHERE PaperlessBilling IS NULL) FROM t
  UNION ALL SELECT 'PaymentMethod', 'not_null', count(*) FILTER (WHERE PaymentMethod IS NULL) FROM t
  UNION ALL SELECT 'MonthlyCharges', 'not_null', count(*) FILTER (WHERE MonthlyCharges IS NULL) FROM t
  UNION ALL SELECT 'Churn', 'not_null', count(*) FILTER (WHERE Churn IS NULL) FROM t
  UNION ALL SELECT 'SeniorCitizen', 'in_set', count(*) FILTER (WHERE SeniorCitizen NOT IN (0, 1)) FROM t
  UNION ALL SELECT 'Churn', 'in_set', count(*) FILTER (WHERE Churn NOT IN ('Yes', 'No')) FROM t
  UNION ALL SELECT 'E', 'in_set', count(*) FILTER (WHERE E NOT IN (0, 1)) FROM t
  UNION ALL SELECT 'tenure', 'non_negative', count(*) FILTER (WHERE tenure < 0) FROM t
  UNION ALL SELECT 'T', 'non_negative', count(*) FILTER (WHERE T < 0) FROM t
  UNION ALL SELECT 'customerID', 'unique', count(*) - count(DISTINCT customerID) FROM t
)
