SELECT * FROM upserted_facts
