SELECT *, clicks / nullif(sum(clicks) OVER (PARTITION BY publisher_id), 0) AS click_share
FROM (
    SELECT publisher_id, isodow(event_time)::INT AS week_day, hours,
           count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversions, avg(click_bid) AS mean_bid
    FROM timed_events WHERE event_time IS NOT NULL GROUP BY ALL
)
