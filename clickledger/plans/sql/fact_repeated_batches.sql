SELECT run_id, batch_id, count(*) AS logged_rows, count(*) FILTER (surplus) AS surplus_rows,
       (sum(clicks) FILTER (surplus))::BIGINT AS surplus_clicks,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM (
    SELECT *, id < max(id) OVER (
        PARTITION BY run_id, batch_id, dates, hours, job_id, campaign_id, group_id, publisher_id
    ) AS surplus
    FROM fact_log
)
GROUP BY run_id, batch_id HAVING surplus_rows > 0
