SELECT campaign_id, msg_time AS silent_from,
       lead(msg_time) OVER (PARTITION BY campaign_id ORDER BY msg_time) AS silent_until
FROM (SELECT DISTINCT campaign_id, msg_time FROM decoded_messages WHERE campaign_id IS NOT NULL)
QUALIFY coalesce(silent_until, (SELECT max(msg_time) FROM raw_messages))
        > silent_from + INTERVAL 6 HOURS
