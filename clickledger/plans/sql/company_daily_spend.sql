SELECT *, sum(spend) OVER (PARTITION BY company_id, date_trunc('month', dates) ORDER BY dates)
           AS spend_month_to_date
FROM (
    SELECT company_id, dates, count(DISTINCT job_id) AS jobs, sum(clicks)::BIGINT AS clicks,
           sum(conversion)::BIGINT AS conversions, coalesce(sum(spend_hour), 0) AS spend
    FROM current_facts WHERE dates IS NOT NULL GROUP BY company_id, dates
)
