WITH declared_names AS (
    SELECT unnest(['create_time', 'bid', 'campaign_id', 'custom_track', 'group_id', 'job_id',
                   'publisher_id', 'ts']) AS name, msg_partition, msg_offset, true AS declared
    FROM raw_messages WHERE payload IS NOT NULL
)
SELECT name AS field_name,
       CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            WHEN regexp_full_match(text, '-?\d+') THEN 'integer' ELSE 'decimal' END AS json_kind,
       coalesce(declared, false) AS declared, count(*) AS messages,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM message_members
FULL JOIN declared_names USING (msg_partition, msg_offset, name)
JOIN raw_messages USING (msg_partition, msg_offset)
GROUP BY ALL
