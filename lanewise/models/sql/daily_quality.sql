SELECT measure_date,
    count(*) AS n_delivered,
    count(*) FILTER (is_full_hour) AS n_full_hours,
    count(good_flow) AS n_flow_usable,
    count(good_speed) AS n_speed_usable,
    count(*) FILTER (quality_status = 'no_measurement') AS n_no_measurement,
    count(*) FILTER (quality_status = 'partial') AS n_partial,
    count(*) FILTER (quality_status = 'data_error') AS n_data_error,
    count(*) FILTER (quality_status = 'excluded') AS n_excluded,
    (100000 * n_flow_usable // n_delivered * 0.001)::DECIMAL(5, 2) AS flow_coverage_pct,
    (100000 * n_speed_usable // n_delivered * 0.001)::DECIMAL(5, 2) AS speed_coverage_pct
FROM weighed_facts
WHERE is_total
GROUP BY measure_date
