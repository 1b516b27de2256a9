-- The messages in which a mistyped value can be recovered, with the recovered values.
WITH members AS (
    -- DuckDB prints 4e0 as 4.0, so the digits of such a number are taken from the payload.
    SELECT *, TRY_CAST(CASE
        WHEN kind = 'VARCHAR' AND regexp_full_match(text, '-?[0-9]+') THEN text
        WHEN kind = 'DOUBLE' AND regexp_full_match(name, 'bid|[a-z]+_id')
            THEN regexp_extract(payload, '"' || name || '"\s*:\s*(-?\d+)\.0+\s*[,}]', 1)
    END AS BIGINT) AS number
    FROM message_members JOIN raw_messages USING (msg_partition, msg_offset)
), fixes AS (
    SELECT msg_partition, msg_offset,
           TRY_CAST(max(number) FILTER (name = 'bid') AS INT) AS bid,
           max(number) FILTER (name = 'campaign_id') AS campaign_id,
           max(number) FILTER (name = 'group_id') AS group_id,
           max(number) FILTER (name = 'job_id') AS job_id,
           max(number) FILTER (name = 'publisher_id') AS publisher_id,
           max(TRY_CAST(text[:19] AS TIMESTAMP)) FILTER (
               name = 'ts' AND regexp_matches(text, '[T.Z]') AND text NOT LIKE '0000%'
               AND regexp_full_match(
                   text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
           ) AS event_time
    FROM members GROUP BY ALL
)
SELECT msg_partition, msg_offset, coalesce(m.bid, f.bid) AS bid,
       coalesce(m.campaign_id, f.campaign_id) AS campaign_id,
       coalesce(m.group_id, f.group_id) AS group_id, coalesce(m.job_id, f.job_id) AS job_id,
       coalesce(m.publisher_id, f.publisher_id) AS publisher_id,
       coalesce(m.event_time, f.event_time) AS event_time,
       list_count([f.bid, f.campaign_id, f.group_id, f.job_id, f.publisher_id,
                   epoch_us(f.event_time)])::INT AS repaired_fields
FROM decoded_messages m JOIN fixes f USING (msg_partition, msg_offset)
WHERE repaired_fields > 0
