-- Stored events with their event time.
SELECT *, event_time::DATE AS dates, hour(event_time)::INT AS hours,
       CASE WHEN custom_track = 'click' THEN bid END AS click_bid
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND ts NOT LIKE '0000%' THEN TRY_CAST(ts AS TIMESTAMP) END AS event_time
    FROM tracking_events
)
