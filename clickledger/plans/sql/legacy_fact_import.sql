SELECT * FROM legacy_facts
