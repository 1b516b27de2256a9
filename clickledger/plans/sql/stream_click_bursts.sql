WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY job_id, publisher_id ORDER BY event_time) + INTERVAL 60 SECONDS AS starts
    FROM timely_messages
    WHERE custom_track = 'click' AND job_id IS NOT NULL AND publisher_id IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY job_id, publisher_id ORDER BY event_time) AS burst
    FROM gaps
)
SELECT job_id, publisher_id, min(event_time) AS first_click, max(event_time) AS last_click,
       count(*) AS clicks, coalesce(sum(click_bid), 0)::DOUBLE AS spend
FROM bursts GROUP BY job_id, publisher_id, burst HAVING count(*) >= 10
