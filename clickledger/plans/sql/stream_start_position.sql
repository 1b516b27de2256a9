SELECT msg_partition, count(*) FILTER (NOT taken) AS skipped, count(*) FILTER (taken) AS consumed,
       min(msg_offset) FILTER (taken) AS first_offset,
       max(msg_offset) FILTER (taken) AS last_offset,
       count(*) FILTER (taken AND custom_track = 'click') AS clicks,
       coalesce(sum(click_bid) FILTER (taken), 0)::DOUBLE AS spend
FROM (
    SELECT *, coalesce(msg_offset > max(msg_offset) FILTER (msg_time < TIMESTAMP '2025-07-03')
                                        OVER (PARTITION BY msg_partition), true) AS taken
    FROM decoded_messages
)
GROUP BY msg_partition
