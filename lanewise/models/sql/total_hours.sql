SELECT * FROM weighed_facts WHERE is_total AND is_full_hour AND site_id IS NOT NULL
