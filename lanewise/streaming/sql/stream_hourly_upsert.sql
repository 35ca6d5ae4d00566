SELECT site_id, site_index, period_start, period_end, lane, vehicle_category, record_id, batch_id,
    batch_time, is_full_hour, is_total, flow, speed, quality_status, flow_usable, speed_usable
FROM hourly_facts
