SELECT * FROM repaired_messages
