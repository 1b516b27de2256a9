SELECT id, job_id, dates, coalesce(f.company_id, j.company_id) AS company_id,
       f.company_id IS NULL AND j.company_id IS NOT NULL AS backfilled
FROM fact_log f LEFT JOIN job_companies j USING (job_id)
