SELECT v.msg_partition, v.msg_offset, v.job_id, v.publisher_id, v.event_time,
       count(c.event_time) AS matched_clicks, max(c.event_time) AS last_click_time
FROM timely_messages v LEFT JOIN timely_messages c
  ON c.custom_track = 'click' AND c.job_id = v.job_id AND c.publisher_id = v.publisher_id
 AND c.event_time BETWEEN v.event_time - INTERVAL 30 MINUTES AND v.event_time
WHERE v.custom_track = 'conversion'
GROUP BY ALL
