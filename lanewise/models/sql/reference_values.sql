SELECT record_id, site_id, site_index, period_start, period_end, lane, vehicle_category,
    reference_type,
    if(e.reference_flow >= 0, e.reference_flow, NULL) AS reference_flow,
    if(e.reference_speed >= 0, e.reference_speed, NULL) AS reference_speed,
    good_flow::DOUBLE / if(e.reference_flow > 0, e.reference_flow, NULL) AS flow_ratio,
    good_speed::DOUBLE / if(e.reference_speed > 0, e.reference_speed, NULL) AS speed_ratio
FROM weighed_facts
JOIN record_extras e USING (record_id)
WHERE reference_type IS NOT NULL
