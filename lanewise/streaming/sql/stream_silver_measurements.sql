SELECT record_id, batch_id, source_row_number, batch_time, site_id, site_index, period_start,
    period_end, lane, vehicle_category, flow, speed, quality_status, flow_usable, speed_usable
FROM silver_measurements
