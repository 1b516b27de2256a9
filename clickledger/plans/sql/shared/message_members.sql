-- The top-level members of each payload; of a repeated name the last.
SELECT m.msg_partition, m.msg_offset, member.key AS name, member.type AS kind,
       member.value ->> '$' AS text
FROM raw_messages m, json_each(m.payload) member
QUALIFY row_number() OVER (
    PARTITION BY m.msg_partition, m.msg_offset, member.key ORDER BY member.id DESC) = 1
