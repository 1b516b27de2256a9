SELECT * FROM decoded_messages
WHERE msg_time BETWEEN event_time AND event_time + INTERVAL 10 MINUTES
