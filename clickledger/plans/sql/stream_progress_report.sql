WITH arrivals AS (
    SELECT msg_time::DATE AS batch_date,
           (dates, hours, job_id, campaign_id, group_id, publisher_id) AS hour_key,
           min(batch_date) OVER (PARTITION BY hour_key) AS first_date
    FROM decoded_messages
), batches AS (
    SELECT batch_date, count(*) AS input_rows, count(DISTINCT hour_key) AS written_rows,
           count(DISTINCT hour_key) FILTER (first_date = batch_date) AS new_keys
    FROM arrivals GROUP BY batch_date
)
SELECT row_number() OVER (ORDER BY batch_date) - 1 AS batch_no, *,
       (sum(new_keys) OVER (ORDER BY batch_date))::BIGINT AS total_keys
FROM batches
