-- Messages with a plain UTC arrival time, and their text if it is one JSON object.
-- DuckDB would let a comma before a closing bracket pass, and the infinities.
SELECT * EXCLUDE (text) REPLACE (make_timestamp(epoch_us(msg_time)) AS msg_time),
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
             AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'),
                                    ',\s*[}\]]|(?i:inf)')
            THEN text END AS payload
FROM (SELECT *, try(decode(msg_value)) AS text FROM tracking_messages)
