SELECT l.run_id, count(*) AS logged_rows, count(c.id) AS current_rows,
       coalesce(sum(c.clicks), 0)::BIGINT AS total_clicks,
       coalesce(sum(c.conversion), 0)::BIGINT AS total_conversions,
       round(coalesce(sum(c.spend_hour), 0)) AS total_spend,
       max(l.updated_at) AS last_updated_at, count(*) > 0 AS passed
FROM fact_log l LEFT JOIN current_facts c ON c.id = l.id
GROUP BY ROLLUP (l.run_id)
