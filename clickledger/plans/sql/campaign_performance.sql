SELECT campaign_id, sum(clicks)::BIGINT AS clicks, sum(conversion)::BIGINT AS conversions
FROM current_facts GROUP BY campaign_id
