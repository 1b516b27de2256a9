SELECT * FROM stored_event_facts
