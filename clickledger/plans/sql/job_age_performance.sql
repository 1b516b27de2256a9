SELECT floor((dates - entered) / 7)::INT AS age_weeks, count(DISTINCT job_id) AS jobs,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       coalesce(sum(click_bid), 0)::DOUBLE AS spend,
       clicks / jobs AS clicks_per_job, spend / nullif(conversions, 0) AS cost_per_conversion
FROM timed_events LEFT JOIN (
    SELECT id AS job_id, make_timestamp(epoch_us(min(created_at)))::DATE AS entered
    FROM master_job GROUP BY id
) USING (job_id)
WHERE job_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY age_weeks
