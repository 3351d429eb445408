WITH v AS (SELECT DISTINCT * FROM campaign_contacts),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY recorded_at DESC) AS r FROM v) WHERE r = 1),
k AS (SELECT * FROM latest WHERE treated IN (0, 1) AND churned_90d IS NOT NULL),
a AS (SELECT campaign_id,
        count(*) FILTER (WHERE treated = 1)::BIGINT AS n_treated,
        count(*) FILTER (WHERE treated = 0)::BIGINT AS n_control,
        avg(churned_90d::DOUBLE) FILTER (WHERE treated = 1) AS rate_treated,
        avg(churned_90d::DOUBLE) FILTER (WHERE treated = 0) AS rate_control
      FROM k GROUP BY campaign_id),
b AS (SELECT *, rate_control - rate_treated AS effect,
        sqrt(rate_treated * (1 - rate_treated) / n_treated + rate_control * (1 - rate_control) / n_control) AS se
      FROM a)
SELECT campaign_id, n_treated, n_control, rate_treated, rate_control, effect, se,
       CASE WHEN se IS NOT NULL AND se <> 0 THEN effect / se END AS z FROM b
