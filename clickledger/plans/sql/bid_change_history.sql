WITH bids AS (
    SELECT job_id, publisher_id, dates, bid, count(*) AS uses FROM timed_events
    WHERE click_bid IS NOT NULL AND job_id IS NOT NULL AND publisher_id IS NOT NULL
      AND event_time IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT job_id, publisher_id, dates, first(bid ORDER BY uses DESC, bid) AS bid,
           sum(uses) AS clicks
    FROM bids GROUP BY job_id, publisher_id, dates
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY job_id, publisher_id ORDER BY dates)
            - row_number() OVER (PARTITION BY job_id, publisher_id, bid ORDER BY dates) AS island
    FROM days
)
SELECT job_id, publisher_id, min(dates) AS first_date, max(dates) AS last_date, bid,
       sum(clicks)::BIGINT AS clicks,
       lag(bid) OVER (PARTITION BY job_id, publisher_id ORDER BY min(dates)) AS previous_bid
FROM islands GROUP BY job_id, publisher_id, bid, island
