SELECT origin, id, job_id, dates, hours,
       coalesce(disqualified_application, 0) AS disqualified_application,
       coalesce(qualified_application, 0) AS qualified_application,
       coalesce(conversion, 0) AS conversion, company_id, group_id, campaign_id, publisher_id,
       bid_set, coalesce(clicks, 0) AS clicks, spend_hour, sources, updated_at, impressions
FROM (
    SELECT 'log' AS origin, * FROM current_facts
    UNION ALL BY NAME
    SELECT 'legacy' AS origin, * FROM legacy_facts o
    WHERE NOT EXISTS (
        SELECT 1 FROM fact_log f
        WHERE (f.dates, f.hours, f.job_id, f.campaign_id, f.group_id, f.publisher_id)
              IS NOT DISTINCT FROM
              (o.dates, o.hours, o.job_id, o.campaign_id, o.group_id, o.publisher_id))
)
