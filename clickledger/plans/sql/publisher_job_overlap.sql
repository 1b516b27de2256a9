WITH delivered AS (
    SELECT *, count(*) OVER (PARTITION BY publisher_id) AS jobs
    FROM (SELECT DISTINCT publisher_id, job_id FROM tracking_events
          WHERE custom_track = 'click' AND job_id IS NOT NULL)
)
SELECT a.publisher_id AS publisher_a, b.publisher_id AS publisher_b, a.jobs AS jobs_a,
       b.jobs AS jobs_b, count(*) AS shared_jobs, count(*) / (a.jobs + b.jobs - count(*)) AS jaccard
FROM delivered a JOIN delivered b ON a.job_id = b.job_id AND a.publisher_id < b.publisher_id
GROUP BY 1, 2, 3, 4
