WITH hourly AS (
    SELECT campaign_id, dates, hours, date_trunc('hour', event_time) AS start, count(*) AS clicks,
           coalesce(sum(click_bid), 0)::DOUBLE AS spend
    FROM timed_events
    WHERE custom_track = 'click' AND campaign_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, min(start) OVER (PARTITION BY campaign_id) AS first_start,
           (SELECT coalesce(sum(p.clicks), 0)::BIGINT FROM hourly p
            WHERE p.campaign_id = h.campaign_id
              AND p.start >= h.start - INTERVAL 168 HOURS AND p.start < h.start) AS prior_clicks
    FROM hourly h
)
SELECT campaign_id, dates, hours, clicks, spend, prior_clicks,
       clicks / (nullif(prior_clicks, 0) / 168) AS spike_ratio
FROM compared
WHERE start >= first_start + INTERVAL 168 HOURS AND clicks >= 10 AND clicks * 168 > 5 * prior_clicks
