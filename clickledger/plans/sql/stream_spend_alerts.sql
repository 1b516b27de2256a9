WITH sums AS (
    SELECT *, sum(bid) OVER (
        PARTITION BY campaign_id, dates ORDER BY msg_time, msg_partition, msg_offset) AS so_far
    FROM decoded_messages
    WHERE click_bid IS NOT NULL AND campaign_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT campaign_id, dates, threshold, msg_partition, msg_offset, msg_time, so_far::DOUBLE AS spend
FROM (SELECT *, unnest([10, 100, 1000]) AS threshold FROM sums)
WHERE so_far >= threshold
QUALIFY row_number() OVER (
    PARTITION BY campaign_id, dates, threshold ORDER BY msg_time, msg_partition, msg_offset) = 1
