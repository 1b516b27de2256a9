WITH totals AS (
    SELECT dates, hours, job_id, campaign_id, group_id, publisher_id,
           max(msg_time)::DATE AS written_on,
           count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversion,
           sum(click_bid)::DOUBLE AS spend_hour
    FROM decoded_messages GROUP BY ALL
)
SELECT dates, hours, job_id, campaign_id, group_id, publisher_id, written_on,
       (SELECT min(company_id) FROM master_job j
        WHERE j.id = t.job_id
          AND (created_at IS NULL OR make_timestamp(epoch_us(created_at))::DATE <= written_on))
           AS company_id,
       clicks, conversion, spend_hour
FROM totals t
