WITH days AS (
    SELECT campaign_id, dates, sum(clicks)::BIGINT AS clicks,
           sum(conversion)::BIGINT AS conversions, coalesce(sum(spend_hour), 0) AS spend
    FROM current_facts WHERE dates IS NOT NULL GROUP BY campaign_id, dates
), weeks AS (
    SELECT d.*, (sum(p.clicks) FILTER (p.dates > d.dates - 7))::BIGINT AS clicks_7d,
           sum(p.spend) FILTER (p.dates > d.dates - 7) AS spend_7d,
           coalesce(sum(p.clicks) FILTER (p.dates = d.dates - 7), 0)::BIGINT AS clicks_week_before
    FROM days d JOIN days p
      ON p.campaign_id IS NOT DISTINCT FROM d.campaign_id
     AND p.dates BETWEEN d.dates - 7 AND d.dates
    GROUP BY ALL
)
SELECT *, 100 * (clicks - clicks_week_before) / nullif(clicks_week_before, 0) AS week_change_pct
FROM weeks
