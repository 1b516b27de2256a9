SELECT CASE WHEN event_time IS NULL THEN 'no_time' WHEN msg_time < event_time THEN 'early'
            WHEN msg_time <= event_time + INTERVAL 10 MINUTES THEN 'timely' ELSE 'late'
       END AS arrival,
       dates, hours, job_id, campaign_id, group_id, publisher_id, count(*) AS messages,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversion,
       count(*) FILTER (custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (custom_track = 'unqualified') AS disqualified_application,
       sum(click_bid)::DOUBLE AS spend_hour,
       sign(sum(click_bid))
           * ((200 * abs(sum(click_bid)) + count(click_bid)) // (2 * count(click_bid))) / 100
           AS bid_set
FROM decoded_messages GROUP BY ALL
