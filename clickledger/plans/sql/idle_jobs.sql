SELECT j.job_id, j.company_id, count(e.event_time) AS earlier_clicks,
       max(e.event_time) AS last_click
FROM job_companies j LEFT JOIN timed_events e
  ON e.job_id = j.job_id AND e.custom_track = 'click' AND e.event_time < TIMESTAMP '2025-06-30'
WHERE j.job_id IN (SELECT id FROM master_job
                   WHERE created_at IS NULL OR created_at < TIMESTAMPTZ '2025-06-30 00:00:00+00')
GROUP BY ALL HAVING last_click IS NULL OR last_click < TIMESTAMP '2025-06-23'
