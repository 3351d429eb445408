SELECT customerID, (CASE WHEN lower(trim(Churn)) = 'yes' THEN 1 ELSE 0 END)::INTEGER AS E,
       coalesce(tenure, 0)::INTEGER AS T, TRY_CAST(trim(TotalCharges) AS DOUBLE) AS total_charges,
       tenure IS NULL AS tenure_missing
FROM telco_customers
