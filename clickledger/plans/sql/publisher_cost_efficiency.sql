WITH totals AS (
    SELECT publisher_id, publisher_id IN (SELECT id FROM master_publisher) AS listed,
           coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(conversion), 0)::BIGINT AS conversions,
           coalesce(sum(qualified_application), 0)::BIGINT AS qualified,
           coalesce(sum(spend_hour), 0) AS spend
    FROM (SELECT * FROM current_facts
          UNION ALL BY NAME SELECT id AS publisher_id FROM master_publisher)
    WHERE publisher_id IS NOT NULL GROUP BY publisher_id
)
SELECT *, spend / nullif(clicks, 0) AS cost_per_click,
       spend / nullif(conversions, 0) AS cost_per_conversion,
       spend / nullif(qualified, 0) AS cost_per_qualified
FROM totals
