WITH written AS (
    SELECT *, TRY_CAST(updated_at AS TIMESTAMP)::DATE AS write_date FROM fact_log
    WHERE regexp_full_match(updated_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND updated_at NOT LIKE '0000%'
), visible AS (
    SELECT * FROM (SELECT DISTINCT write_date AS as_of FROM written)
    JOIN written ON write_date <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, run_id, dates, hours, job_id, campaign_id, group_id, publisher_id
        ORDER BY batch_id DESC, id DESC) = 1
)
SELECT as_of, count(*) AS visible_rows, sum(clicks)::BIGINT AS total_clicks,
       sum(conversion)::BIGINT AS total_conversions, coalesce(sum(spend_hour), 0) AS total_spend
FROM visible GROUP BY as_of
