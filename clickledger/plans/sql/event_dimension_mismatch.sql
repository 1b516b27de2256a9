SELECT job_id, count(*) AS event_rows,
       count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM master_job j
           WHERE j.id = e.job_id AND j.campaign_id IS NOT DISTINCT FROM e.campaign_id
       )) AS other_campaign,
       count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM master_job j
           WHERE j.id = e.job_id AND j.group_id IS NOT DISTINCT FROM e.group_id
       )) AS other_group,
       count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM master_publisher p WHERE p.id = e.publisher_id
       )) AS unknown_publisher
FROM tracking_events e WHERE job_id IN (SELECT id FROM master_job) GROUP BY job_id
