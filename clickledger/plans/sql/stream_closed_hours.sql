SELECT dates, hours, job_id, campaign_id, group_id, publisher_id,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversion,
       count(*) FILTER (custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (custom_track = 'unqualified') AS disqualified_application,
       sum(click_bid)::DOUBLE AS spend_hour,
       sign(sum(click_bid))
           * ((200 * abs(sum(click_bid)) + count(click_bid)) // (2 * count(click_bid))) / 100
           AS bid_set
FROM timely_messages
WHERE date_trunc('hour', event_time) + INTERVAL 70 MINUTES
      <= (SELECT max(event_time) FROM timely_messages)
GROUP BY ALL
