SELECT count(*) AS job_rows, count(DISTINCT id) AS distinct_jobs,
       (SELECT count(*) FROM (SELECT id FROM master_job GROUP BY id HAVING count(*) > 1))
           AS repeated_jobs,
       (SELECT count(*)
        FROM (SELECT id FROM master_job GROUP BY id HAVING count(DISTINCT company_id) > 1))
           AS conflicting_jobs,
       count(*) - count(campaign_id) AS null_campaign_rows,
       count(*) - count(group_id) AS null_group_rows,
       count(*) - count(company_id) AS null_company_rows,
       (SELECT count(*) FROM master_publisher) AS publisher_rows,
       (SELECT count(DISTINCT id) FROM master_publisher) AS distinct_publishers,
       count(*) >= 1 AS passed
FROM master_job
