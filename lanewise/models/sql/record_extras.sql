-- Per record, the extra fields and the period bounds as written.
SELECT md5(batch_id || ':' || source_row_number) AS record_id,
    max(text) FILTER (field = 'period_start') AS start_text,
    max(text) FILTER (field = 'period_end') AS end_text,
    max(text) FILTER (field = 'direction') AS direction,
    max(number) FILTER (field = 'speed_spread') AS speed_spread,
    max(text) FILTER (field = 'reference_type') AS reference_type,
    max(number) FILTER (field = 'reference_flow') AS reference_flow,
    max(number) FILTER (field = 'reference_speed') AS reference_speed
FROM field_values
GROUP BY batch_id, source_row_number
