SELECT job_id, company_id,
       count(*) FILTER (custom_track = 'click') AS clicks,
       count(*) FILTER (custom_track = 'conversion') AS conversion,
       count(*) FILTER (custom_track = 'qualified') AS qualified_application,
       count(*) FILTER (custom_track = 'unqualified') AS disqualified_application,
       coalesce(sum(click_bid), 0)::DOUBLE AS spend,
       100 * conversion / nullif(clicks, 0) AS conversion_rate_pct,
       100 * qualified_application / nullif(qualified_application + disqualified_application, 0)
           AS qualified_pct,
       spend / nullif(qualified_application, 0) AS cost_per_qualified
FROM timed_events LEFT JOIN job_companies USING (job_id)
WHERE job_id IS NOT NULL GROUP BY job_id, company_id
