SELECT l.dates, count(*) AS logged_rows, count(c.id) AS current_rows,
       sum(l.clicks)::BIGINT AS naive_clicks, sum(c.clicks)::BIGINT AS true_clicks,
       sum(l.conversion)::BIGINT AS naive_conversions,
       sum(c.conversion)::BIGINT AS true_conversions,
       coalesce(sum(l.spend_hour), 0) AS naive_spend, coalesce(sum(c.spend_hour), 0) AS true_spend,
       naive_clicks / nullif(true_clicks, 0) AS click_inflation
FROM fact_log l LEFT JOIN current_facts c ON c.id = l.id
GROUP BY l.dates
