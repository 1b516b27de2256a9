SELECT click_publisher_id AS publisher_id, window_minutes,
       count(*) FILTER (event_time <= click_time + to_minutes(window_minutes)) AS conversions,
       conversions / count(*) AS kept_share
FROM credited_conversions, (SELECT unnest([5, 30, 120, 360, 1440]) AS window_minutes)
WHERE click_time IS NOT NULL
GROUP BY click_publisher_id, window_minutes
