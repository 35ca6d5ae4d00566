SELECT measure_date, quality_status, count(*) AS n_records,
    count(*) FILTER (flow_usable) AS n_flow_usable,
    count(*) FILTER (speed_usable) AS n_speed_usable,
    count(*) - count(vehicle_category) AS n_no_category, count(deviation) AS n_deviation
FROM silver_measurements
GROUP BY ALL
