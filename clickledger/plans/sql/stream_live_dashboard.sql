WITH items AS (
    SELECT CASE WHEN grouping(campaign_id) = 0 THEN 'campaigns'
                WHEN grouping(publisher_id) = 0 THEN 'top_publishers'
                WHEN grouping(hour_text) = 0 THEN 'hours' ELSE 'kpis' END AS panel,
           coalesce(campaign_id::VARCHAR, publisher_id::VARCHAR, hour_text) AS item, publisher_id,
           count(*) FILTER (custom_track = 'click') AS clicks,
           count(*) FILTER (custom_track = 'conversion') AS conversions,
           sum(click_bid)::DOUBLE AS bids
    FROM (SELECT *, strftime(event_time, '%Y-%m-%d %H') AS hour_text FROM decoded_messages)
    GROUP BY GROUPING SETS ((), (campaign_id), (publisher_id), (hour_text))
)
SELECT panel, item, clicks, conversions, if(panel = 'kpis', coalesce(bids, 0), bids) AS spend,
       (20000 * conversions + clicks) // (2 * nullif(clicks, 0)) / 100 AS conversion_rate_pct
FROM items
QUALIFY panel <> 'top_publishers' OR row_number() OVER (
    PARTITION BY panel ORDER BY bids DESC NULLS LAST, publisher_id NULLS LAST) <= 10
