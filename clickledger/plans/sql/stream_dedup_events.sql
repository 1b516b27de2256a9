SELECT DISTINCT create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id,
       event_time
FROM timely_messages WHERE create_time IS NOT NULL
