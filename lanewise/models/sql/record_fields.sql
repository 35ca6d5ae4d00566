-- One row per raw record, with its typed fields.
SELECT md5(batch_id || ':' || source_row_number) AS record_id,
    batch_id, source_row_number, ingested_at,
    coalesce(bool_or(is_unreadable), false) AS is_unreadable,
    max(text) FILTER (field = 'site_id') AS site_id,
    max(text) FILTER (field = 'site_index') AS site_index,
    max(time) FILTER (field = 'period_start') AS period_start,
    max(time) FILTER (field = 'period_end') AS period_end,
    max(number) FILTER (field = 'flow_obs') AS flow_obs,
    max(number) FILTER (field = 'speed_obs') AS speed_obs,
    max(number) FILTER (field = 'flow_minutes') AS flow_minutes,
    max(number) FILTER (field = 'speed_minutes') AS speed_minutes,
    max(flag) FILTER (field = 'speed_error') AS speed_error,
    max(flag) FILTER (field = 'flow_error') AS flow_error,
    max(number) FILTER (field = 'flow_raw') AS flow_raw,
    max(number) FILTER (field = 'speed_raw') AS speed_raw,
    max(number) FILTER (field = 'weighted_speed_raw') AS weighted_speed_raw,
    max(text) FILTER (field = 'lane') AS lane,
    max(text) FILTER (field = 'vehicle_category') AS vehicle_category,
    max(text) FILTER (field = 'exclusion') AS exclusion,
    max(text) FILTER (field = 'deviation') AS deviation
FROM raw_records
LEFT JOIN field_values USING (batch_id, source_row_number)
GROUP BY batch_id, source_row_number, ingested_at
