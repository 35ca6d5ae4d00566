-- The daily figures of every series and category, total traffic included.
WITH days AS (
    SELECT measure_date,
        year(measure_date)::SMALLINT AS year,
        month(measure_date)::SMALLINT AS month,
        week(measure_date)::SMALLINT AS iso_week,
        isodow(measure_date)::SMALLINT AS iso_weekday,
        site_id, site_index, lane, vehicle_category,
        count(*) AS n_delivered,
        count(*) FILTER (is_full_hour) AS n_full_hours,
        count(good_flow) FILTER (is_full_hour) AS n_flow_hours,
        count(good_speed) FILTER (is_full_hour) AS n_speed_hours,
        sum(good_flow) FILTER (is_full_hour)::DECIMAL(28, 6) AS flow_sum,
        avg(good_flow) FILTER (is_full_hour) AS flow_mean,
        avg(good_speed) FILTER (is_full_hour) AS speed_mean,
        sum(weighed_speed) FILTER (is_full_hour) AS speed_numerator,
        sum(weight) FILTER (is_full_hour)::DECIMAL(28, 6) AS speed_weight,
        count(*) FILTER (quality_status = 'data_error') AS n_data_error,
        count(*) FILTER (quality_status = 'excluded') AS n_excluded
    FROM weighed_facts
    GROUP BY ALL
)
SELECT * EXCLUDE (n_data_error, n_excluded),
    speed_numerator / speed_weight AS speed_weighted_mean,
    (100000 * n_flow_hours // nullif(n_full_hours, 0) * 0.001)::DECIMAL(5, 2) AS flow_coverage_pct,
    (100000 * n_speed_hours // nullif(n_full_hours, 0) * 0.001)::DECIMAL(5, 2) AS speed_coverage_pct,
    n_data_error, n_excluded
FROM days
