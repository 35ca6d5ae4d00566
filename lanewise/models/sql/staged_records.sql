SELECT record_id, batch_id, source_row_number, object_key, file_name, checksum_sha256, batch_time,
    r.* EXCLUDE (record_id, batch_id, source_row_number, is_unreadable),
    if(flow_raw >= 0, flow_raw, NULL) AS flow,
    if(speed_raw >= 0, speed_raw, NULL) AS speed,
    if(weighted_speed_raw >= 0, weighted_speed_raw, NULL) AS weighted_speed,
    concat(',', exclusion, ',') LIKE '%,i,%' AS flow_excluded,
    concat(',', exclusion, ',') LIKE '%,v,%' AS speed_excluded,
    concat(',', exclusion, ',') LIKE '%,cat,%' AS category_excluded
FROM record_fields r
JOIN ingestion_batches USING (batch_id)
WHERE status = 'loaded' AND NOT is_unreadable
