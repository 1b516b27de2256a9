SELECT id, run_id, dates, hours, job_id, campaign_id, group_id, publisher_id,
       clicks, conversion, spend_hour
FROM current_facts f WHERE NOT EXISTS (SELECT 1 FROM master_job j WHERE j.id = f.job_id)
