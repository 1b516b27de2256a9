SELECT msg_partition, msg_offset, msg_time, msg_time::DATE AS arrival_date,
       lower(hex(msg_key)) AS key_hex, octet_length(msg_value) AS value_bytes,
       sha256(msg_value) AS value_sha256
FROM raw_messages
