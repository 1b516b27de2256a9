SELECT company_id,
       row_number() OVER (PARTITION BY company_id ORDER BY spend DESC, job_id)::INT AS spend_rank,
       job_id, spend, conversions,
       spend / nullif(sum(spend) OVER (PARTITION BY company_id), 0) AS spend_share
FROM (
    SELECT company_id, job_id, coalesce(sum(spend_hour), 0) AS spend,
           sum(conversion)::BIGINT AS conversions
    FROM current_facts WHERE company_id IS NOT NULL AND job_id IS NOT NULL GROUP BY ALL
)
QUALIFY spend_rank <= 3
