-- The hourly facts of all messages.
WITH totals AS (
    SELECT dates, hours, job_id, campaign_id, group_id, publisher_id,
           count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversion,
           count(*) FILTER (custom_track = 'qualified') AS qualified_application,
           count(*) FILTER (custom_track = 'unqualified') AS disqualified_application,
           sum(click_bid)::DOUBLE AS spend_hour,
           sign(sum(click_bid))
               * ((200 * abs(sum(click_bid)) + count(click_bid)) // (2 * count(click_bid))) / 100
               AS bid_set
    FROM decoded_messages GROUP BY ALL
)
SELECT job_id, dates, hours, disqualified_application, qualified_application, conversion,
       company_id, group_id, campaign_id, publisher_id,
       bid_set, clicks, spend_hour, 'Kafka-Streaming' AS sources
FROM totals LEFT JOIN job_companies USING (job_id)
