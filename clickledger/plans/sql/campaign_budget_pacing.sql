-- Usual spend is kept multiplied by the campaign's number of days, so that sums stay exact.
WITH clicks AS (
    SELECT * FROM timed_events WHERE custom_track = 'click' AND event_time < '2025-06-29 12:00:00'
), ages AS (
    SELECT campaign_id, DATE '2025-06-29' - min(dates) AS age FROM clicks GROUP BY ALL
), curves AS (
    SELECT campaign_id, hours, sum(bid) AS usual FROM clicks WHERE dates < '2025-06-29' GROUP BY ALL
), actuals AS (
    SELECT campaign_id, date_trunc('hour', event_time) AS hour_start, sum(bid) AS actual
    FROM clicks GROUP BY ALL
), periods AS (
    SELECT *, unnest(range(first_date::TIMESTAMP, (last_date + 1)::TIMESTAMP, INTERVAL 1 HOUR))
              AS hour_start
    FROM campaign_budgets WHERE campaign_id IS NOT NULL AND amount > 0 AND first_date <= last_date
), budget_hours AS (
    SELECT id, campaign_id, first_date, last_date, amount, hour_start,
           hour_start < '2025-06-29 12:00:00' AS past, greatest(age, 1) AS days,
           coalesce(usual, 0) AS usual, coalesce(actual, 0) AS actual
    FROM (SELECT *, hour(hour_start) AS hours FROM periods)
    LEFT JOIN ages USING (campaign_id) LEFT JOIN curves USING (campaign_id, hours)
    LEFT JOIN actuals USING (campaign_id, hour_start)
), running AS (
    SELECT *,
           sum(if(past, actual * days, usual)) OVER (PARTITION BY id ORDER BY hour_start) AS so_far
    FROM budget_hours
)
SELECT id, campaign_id, first_date, last_date, amount, sum(actual)::DOUBLE AS spent,
       CASE WHEN sum(usual) > 0 THEN amount * sum(if(past, usual, 0)) / sum(usual) END AS planned,
       sum(actual) + sum(if(past, 0, usual)) / max(days) AS projected,
       min(hour_start) FILTER (so_far >= amount::HUGEINT * days) AS run_out_hour
FROM running GROUP BY id, campaign_id, first_date, last_date, amount
