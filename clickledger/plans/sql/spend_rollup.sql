SELECT (4 - bit_count(grouping(company_id, campaign_id, group_id, job_id)))::INT AS depth,
       company_id, campaign_id, group_id, job_id, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(conversion), 0)::BIGINT AS conversions, coalesce(sum(spend_hour), 0) AS spend
FROM current_facts GROUP BY ROLLUP (company_id, campaign_id, group_id, job_id)
