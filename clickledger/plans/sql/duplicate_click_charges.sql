WITH charged AS (
    SELECT *, create_time IS NOT NULL AND row_number() OVER (
        PARTITION BY create_time, bid, campaign_id, group_id, job_id, publisher_id, ts) > 1
        AS surplus
    FROM tracking_events WHERE custom_track = 'click'
)
SELECT company_id, count(*) AS clicks, coalesce(sum(bid), 0)::DOUBLE AS spend,
       count(*) FILTER (surplus) AS surplus_clicks,
       coalesce(sum(bid) FILTER (surplus), 0)::DOUBLE AS surplus_spend
FROM charged LEFT JOIN job_companies USING (job_id) GROUP BY company_id
