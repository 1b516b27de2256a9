SELECT (SELECT count(*) FROM master_job) AS job_rows, count(*) AS published,
       count(DISTINCT (dates, hours, job_id, campaign_id, group_id, publisher_id)) AS fact_rows,
       count(*) FILTER (custom_track = 'click') AS total_clicks,
       count(*) FILTER (custom_track = 'conversion') AS total_conversions,
       coalesce(sum(click_bid), 0)::DOUBLE AS total_spend,
       CASE WHEN NOT EXISTS (SELECT 1 FROM master_job) THEN 'no_jobs'
            WHEN count(*) = 0 THEN 'empty' ELSE 'pass' END AS status
FROM timed_events WHERE EXISTS (SELECT 1 FROM master_job)
