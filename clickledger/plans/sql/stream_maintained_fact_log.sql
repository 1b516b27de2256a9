WITH early_companies AS (
    SELECT id AS job_id, min(company_id) AS early_company FROM master_job
    WHERE created_at IS NULL OR make_timestamp(epoch_us(created_at)) < '2025-06-26'
    GROUP BY id
), keys AS (
    SELECT stage, dates, hours, job_id, campaign_id, group_id, publisher_id,
           max(msg_time) >= '2025-07-03 12:30:00' AS rewritten,
           count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversions,
           sum(click_bid) AS bids
    FROM decoded_messages
    JOIN (VALUES ('consumed'), ('filled'), ('compacted'), ('resumed')) stages(stage)
      ON stage = 'resumed' OR msg_time < '2025-07-03 12:30:00'
    GROUP BY ALL
)
SELECT stage,
       CASE WHEN rewritten THEN company_id WHEN stage = 'consumed' THEN early_company
            ELSE coalesce(early_company, company_id) END AS company_id,
       count(*) AS fact_rows, sum(clicks)::BIGINT AS clicks,
       sum(conversions)::BIGINT AS conversions, coalesce(sum(bids), 0)::DOUBLE AS spend
FROM keys LEFT JOIN early_companies USING (job_id) LEFT JOIN job_companies USING (job_id)
GROUP BY 1, 2
