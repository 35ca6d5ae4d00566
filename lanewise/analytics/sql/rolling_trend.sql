WITH pairs AS (
    SELECT e.*, d.measure_date AS day, d.flow_mean AS day_mean, d.measure_date - e.measure_date AS age
    FROM daily_total d
    JOIN daily_total e ON d.site_id = e.site_id
        AND (d.site_index, d.lane) IS NOT DISTINCT FROM (e.site_index, e.lane)
        AND e.measure_date BETWEEN d.measure_date - 27 AND d.measure_date
)
SELECT site_id, site_index, lane, day AS measure_date, count(*) FILTER (age < 7) AS days_7d,
    sum(flow_sum::DOUBLE) FILTER (age < 7) / nullif(sum(n_flow_hours) FILTER (age < 7), 0)
        AS flow_mean_7d,
    sum(flow_sum::DOUBLE) / nullif(sum(n_flow_hours), 0) AS flow_mean_28d,
    sum(speed_numerator) FILTER (age < 7) / sum(speed_weight) FILTER (age < 7) AS speed_7d,
    max(day_mean) / nullif(max(flow_mean) FILTER (age = 7), 0) AS week_ratio
FROM pairs
GROUP BY site_id, site_index, lane, day
