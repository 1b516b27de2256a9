WITH loads AS (
    SELECT msg_partition, count(*) AS messages,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
           count(*) FILTER (msg_key <> encode(job_id::VARCHAR)) AS wrong_keys
    FROM decoded_messages GROUP BY msg_partition
), busiest AS (
    SELECT msg_partition, job_id AS top_job_id, count(*) AS top_job_messages
    FROM decoded_messages WHERE job_id IS NOT NULL GROUP BY msg_partition, job_id
    QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY count(*) DESC, job_id) = 1
)
SELECT * FROM loads LEFT JOIN busiest USING (msg_partition)
