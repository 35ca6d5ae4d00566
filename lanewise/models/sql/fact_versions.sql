-- Every version that competes for a fact. The highest version of a key is the newest.
SELECT m.*, updated_at,
    md5(to_json([
        site_id, site_index, period_start::VARCHAR, period_end::VARCHAR, lane, vehicle_category
    ])::VARCHAR) AS natural_key,
    (date_diff('microsecond', period_start, period_end) / 6e7)::DECIMAL(18, 6) AS duration_minutes,
    period_start + INTERVAL 1 HOUR = period_end AS is_full_hour,
    vehicle_category IS NOT DISTINCT FROM 'anyVehicle' AS is_total,
    row_number() OVER (
        PARTITION BY site_id, site_index, period_start, period_end, lane, vehicle_category
        ORDER BY m.batch_time, source_row_number, batch_id
    ) AS version
FROM silver_measurements m
JOIN ingestion_batches USING (batch_id)
WHERE m.file_name <> 'intensiteit_snelheid_test.csv'
