SELECT * FROM hourly_facts
