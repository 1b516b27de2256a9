WITH sightings AS (
    SELECT *, true AS stored FROM timed_events
    UNION ALL BY NAME SELECT *, false AS stored FROM decoded_messages
), shared_hours AS (
    SELECT dates, hours FROM timed_events INTERSECT SELECT dates, hours FROM decoded_messages
)
SELECT dates, hours, job_id, campaign_id, group_id, publisher_id,
       count(*) FILTER (stored) AS stored_events,
       count(*) FILTER (stored AND custom_track = 'click') AS stored_clicks,
       count(*) FILTER (stored AND custom_track = 'conversion') AS stored_conversions,
       coalesce(sum(click_bid) FILTER (stored), 0)::DOUBLE AS stored_spend,
       count(*) FILTER (NOT stored) AS topic_events,
       count(*) FILTER (NOT stored AND custom_track = 'click') AS topic_clicks,
       count(*) FILTER (NOT stored AND custom_track = 'conversion') AS topic_conversions,
       coalesce(sum(click_bid) FILTER (NOT stored), 0)::DOUBLE AS topic_spend
FROM sightings JOIN shared_hours USING (dates, hours)
GROUP BY ALL
HAVING stored_events != topic_events OR stored_clicks != topic_clicks
    OR stored_conversions != topic_conversions OR stored_spend != topic_spend
