SELECT record_id, measure_date, quality_status,
    count(*) OVER (PARTITION BY measure_date, quality_status) AS stratum_size,
    object_key, source_row_number, site_id, flow, speed, payload
FROM hourly_facts
JOIN raw_records USING (batch_id, source_row_number)
QUALIFY row_number() OVER (PARTITION BY measure_date, quality_status ORDER BY record_id) <= 5
