SELECT msg_partition, msg_offset, create_time, bid, campaign_id, custom_track, group_id, job_id,
       publisher_id, event_time
FROM decoded_messages
