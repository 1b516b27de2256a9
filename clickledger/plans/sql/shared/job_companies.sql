SELECT id AS job_id, min(company_id) AS company_id FROM master_job GROUP BY id
