SELECT * FROM message_facts
