WITH calendar AS (
    SELECT site_id, site_index, lane,
        unnest(generate_series(min(measure_date), max(measure_date), INTERVAL 1 DAY))::DATE
            AS measure_date
    FROM total_hours
    GROUP BY site_id, site_index, lane
)
SELECT site_id, site_index, lane, measure_date,
    count(DISTINCT measure_hour)::INT AS hours_delivered,
    count(DISTINCT measure_hour) FILTER (flow_usable)::INT AS flow_hours,
    count(DISTINCT measure_hour) FILTER (speed_usable)::INT AS speed_hours,
    (100 * flow_hours / 24)::DECIMAL(5, 2) AS flow_coverage_pct,
    (100 * speed_hours / 24)::DECIMAL(5, 2) AS speed_coverage_pct
FROM (SELECT * FROM calendar UNION ALL BY NAME SELECT * FROM total_hours)
GROUP BY site_id, site_index, lane, measure_date
