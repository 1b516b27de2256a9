WITH usable AS MATERIALIZED (
    SELECT string_split(lower(create_time), '-') AS part, event_time FROM timed_events
    WHERE event_time IS NOT NULL AND regexp_full_match(create_time,
        '[[:xdigit:]]{8}-[[:xdigit:]]{4}-1[[:xdigit:]]{3}-[[:xdigit:]]{4}-[[:xdigit:]]{12}')
), offsets AS (
    SELECT part[5] AS producer_node,
           date_diff('second', TIMESTAMP '1582-10-15', event_time)
               - ('0x' || part[3][2:] || part[2] || part[1])::BIGINT // 10000000 AS seconds
    FROM usable
)
SELECT producer_node, count(*) AS event_rows, min(seconds) AS min_offset_s,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_offset_s,
       max(seconds) AS max_offset_s, abs(median_offset_s) > 60 AS clock_wrong
FROM offsets GROUP BY producer_node
