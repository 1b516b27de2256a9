-- Each conversion with its job's last click of the 24 hours before.
WITH clicks AS (
    SELECT * FROM timed_events WHERE custom_track = 'click' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id, event_time ORDER BY publisher_id, bid) = 1
), conversions AS (
    SELECT v.*, (SELECT max(c.event_time) FROM clicks c
                 WHERE c.job_id = v.job_id
                   AND c.event_time BETWEEN v.event_time - INTERVAL 24 HOURS AND v.event_time)
               AS click_time
    FROM timed_events v WHERE custom_track = 'conversion'
)
SELECT v.create_time, v.job_id, v.publisher_id, v.event_time, click_time,
       c.publisher_id AS click_publisher_id, c.bid AS click_bid
FROM conversions v LEFT JOIN clicks c ON c.job_id = v.job_id AND c.event_time = click_time
