SELECT time_bucket(INTERVAL 10 MINUTES, event_time) - to_minutes(back) AS window_start, campaign_id,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       coalesce(sum(click_bid), 0)::DOUBLE AS spend
FROM (SELECT *, unnest([0, 10, 20, 30, 40, 50]) AS back FROM timely_messages)
GROUP BY ALL
