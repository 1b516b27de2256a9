SELECT dates, limit_minutes, count(*) AS messages, count(*) FILTER (late) AS late_messages,
       count(*) FILTER (late AND custom_track = 'click') AS late_clicks,
       coalesce(sum(click_bid) FILTER (late), 0)::DOUBLE AS late_spend
FROM (
    SELECT *, msg_time > event_time + to_minutes(limit_minutes) AS late
    FROM (SELECT *, unnest([1, 10, 60, 1440]) AS limit_minutes FROM decoded_messages)
    WHERE event_time IS NOT NULL
)
GROUP BY dates, limit_minutes
