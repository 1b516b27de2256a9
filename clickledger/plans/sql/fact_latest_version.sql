SELECT * FROM current_facts
