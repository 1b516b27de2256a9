SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN coalesce(create_time, custom_track, ts) IS NULL
             AND coalesce(bid, campaign_id, group_id, job_id, publisher_id) IS NULL
                THEN 'unreadable'
            WHEN job_id IS NULL THEN 'no_job'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN coalesce(custom_track, '')
                 NOT IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'unknown_track'
       END AS reason,
       octet_length(msg_value) AS value_bytes
FROM decoded_messages WHERE reason IS NOT NULL
