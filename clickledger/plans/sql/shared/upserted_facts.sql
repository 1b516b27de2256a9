-- For each hour key the last staged row or, without one, the last logged row.
SELECT job_id, dates, hours, disqualified_application, qualified_application, conversion,
       company_id, group_id, campaign_id, publisher_id,
       bid_set, clicks, spend_hour, sources, updated_at,
       CASE WHEN NOT staged THEN 'kept'
            WHEN bool_and(staged) OVER hour_key THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT *, false AS staged FROM fact_log
      UNION ALL BY NAME SELECT *, true AS staged FROM fact_stage)
WINDOW hour_key AS (PARTITION BY dates, hours, job_id, campaign_id, group_id, publisher_id)
QUALIFY row_number() OVER (hour_key ORDER BY staged DESC, run_id DESC, batch_id DESC, id DESC) = 1
