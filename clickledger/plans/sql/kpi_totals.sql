SELECT coalesce(sum(clicks), 0)::BIGINT AS total_clicks,
       coalesce(sum(spend_hour), 0) AS total_spend,
       coalesce(sum(conversion), 0)::BIGINT AS total_conversions,
       (20000 * total_conversions + total_clicks) // (2 * nullif(total_clicks, 0)) / 100
           AS conversion_rate_pct
FROM current_facts
