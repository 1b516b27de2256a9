WITH sightings AS (
    SELECT create_time, event_time, 1 AS stored, 0 AS sent FROM timed_events
    UNION ALL
    SELECT create_time, event_time, 0, 1 FROM decoded_messages
), found AS (
    SELECT min(event_time)::DATE AS dates, sum(stored) AS stored, sum(sent) AS sent
    FROM sightings WHERE create_time IS NOT NULL GROUP BY create_time
)
SELECT dates, count(*) FILTER (stored > 0 AND sent > 0) AS in_both,
       count(*) FILTER (sent = 0) AS only_stored, count(*) FILTER (stored = 0) AS only_on_topic,
       count(*) FILTER (sent > 1) AS resent_events,
       sum(greatest(sent - 1, 0))::BIGINT AS surplus_messages
FROM found GROUP BY dates
