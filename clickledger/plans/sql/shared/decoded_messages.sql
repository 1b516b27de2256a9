-- Messages with the eight event fields and the event time.
WITH members AS (
    SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(text AS BIGINT) END AS number
    FROM message_members
), fields AS (
    SELECT msg_partition, msg_offset,
           max(text) FILTER (name = 'create_time') AS create_time,
           TRY_CAST(max(number) FILTER (name = 'bid') AS INT) AS bid,
           max(number) FILTER (name = 'campaign_id') AS campaign_id,
           max(text) FILTER (name = 'custom_track') AS custom_track,
           max(number) FILTER (name = 'group_id') AS group_id,
           max(number) FILTER (name = 'job_id') AS job_id,
           max(number) FILTER (name = 'publisher_id') AS publisher_id,
           max(text) FILTER (name = 'ts') AS ts
    FROM members GROUP BY ALL
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND ts NOT LIKE '0000%' THEN TRY_CAST(ts AS TIMESTAMP) END AS event_time
    FROM raw_messages LEFT JOIN fields USING (msg_partition, msg_offset)
)
SELECT *, event_time::DATE AS dates, hour(event_time)::INT AS hours,
       CASE WHEN custom_track = 'click' THEN bid END AS click_bid
FROM timed
