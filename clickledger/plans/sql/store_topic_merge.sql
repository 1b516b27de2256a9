SELECT *, 'store' AS origin FROM tracking_events WHERE create_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY create_time
    ORDER BY bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts) = 1
UNION ALL
SELECT create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts, 'topic'
FROM decoded_messages m
WHERE create_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tracking_events e WHERE e.create_time = m.create_time)
QUALIFY row_number() OVER (
    PARTITION BY create_time ORDER BY msg_time, msg_partition, msg_offset) = 1
