SELECT site_id, period_start, period_end, direction, lane, vehicle_category,
    count(*) AS n_records, count(DISTINCT batch_id) AS n_batches,
    count(DISTINCT site_index) AS n_indexes,
    count(DISTINCT concat(flow_raw, '/', speed_raw)) AS n_readings, n_readings > 1 AS conflicting
FROM silver_measurements
LEFT JOIN record_extras USING (record_id)
GROUP BY site_id, period_start, period_end, direction, lane, vehicle_category
HAVING count(*) > 1
