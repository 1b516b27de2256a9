WITH changes AS (
    SELECT 1 AS step, dates, hours, job_id, campaign_id, group_id, publisher_id,
           sum(clicks) AS clicks, sum(conversion) AS conversion, sum(spend_hour) AS spend_hour
    FROM current_facts GROUP BY ALL
    UNION ALL BY NAME SELECT 2 AS step, * FROM fact_stage
    UNION ALL BY NAME SELECT 3 AS step, * FROM stored_event_facts
), states AS (
    SELECT stage, changes.*,
           strftime(dates, '%Y-%m-%d ') || lpad(hours::VARCHAR, 2, '0') AS hour_text
    FROM (VALUES (1, 'compacted'), (2, 'restated'), (3, 'backfilled')) stages(reached, stage)
    LEFT JOIN changes ON step <= reached
    QUALIFY row_number() OVER (
        PARTITION BY stage, dates, hours, job_id, campaign_id, group_id, publisher_id
        ORDER BY step DESC, id DESC) = 1
), items AS (
    SELECT stage,
           CASE WHEN grouping(campaign_id) = 0 THEN 'campaigns'
                WHEN grouping(publisher_id) = 0 THEN 'top_publishers'
                WHEN grouping(hour_text) = 0 THEN 'hours' ELSE 'kpis' END AS panel,
           coalesce(campaign_id::VARCHAR, publisher_id::VARCHAR, hour_text) AS item, publisher_id,
           count(step) AS fact_rows, coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(conversion), 0)::BIGINT AS conversions, sum(spend_hour) AS spent
    FROM states
    GROUP BY GROUPING SETS (
        (stage), (stage, campaign_id), (stage, publisher_id), (stage, hour_text))
)
SELECT stage, panel, item, fact_rows, clicks, conversions,
       if(panel = 'kpis', coalesce(spent, 0), spent) AS spend,
       (20000 * conversions + clicks) // (2 * nullif(clicks, 0)) / 100 AS conversion_rate_pct
FROM items
WHERE fact_rows > 0 OR panel = 'kpis'
QUALIFY panel <> 'top_publishers' OR row_number() OVER (
    PARTITION BY stage, panel ORDER BY spent DESC NULLS LAST, publisher_id NULLS LAST) <= 10
