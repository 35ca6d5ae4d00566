SELECT site_id, site_index, min(period_start) AS first_period, max(period_end) AS last_period,
    count(*) AS n_records, count(*) FILTER (quality_status = 'usable') AS n_usable,
    count(DISTINCT lane) AS n_lanes, count(DISTINCT vehicle_category) AS n_categories
FROM silver_measurements
GROUP BY ALL
