-- The newest version of each hour key in each run.
SELECT * FROM fact_log
QUALIFY row_number() OVER (
    PARTITION BY run_id, dates, hours, job_id, campaign_id, group_id, publisher_id
    ORDER BY batch_id DESC, id DESC) = 1
