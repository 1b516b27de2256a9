SELECT 'job' AS id_kind, id AS id_value, count(*) AS weight FROM master_job GROUP BY id
UNION ALL
SELECT 'campaign', campaign_id, count(*) FROM master_job WHERE campaign_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'group', group_id, count(*) FROM master_job WHERE group_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT DISTINCT 'publisher', id, 1 FROM master_publisher
