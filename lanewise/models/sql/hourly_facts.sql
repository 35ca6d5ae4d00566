SELECT natural_key, record_id, batch_id, source_row_number, object_key, file_name, batch_time,
    site_id, site_index, period_start, period_end, measure_date, measure_hour, duration_minutes,
    is_full_hour, lane, vehicle_category, is_total, flow, speed, weighted_speed, flow_obs,
    speed_obs, flow_minutes, speed_minutes, flow_usable, speed_usable, quality_status,
    flow_error, speed_error, exclusion, deviation
FROM fact_versions
QUALIFY version = max(version) OVER (PARTITION BY natural_key)
