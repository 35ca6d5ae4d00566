-- Straight from the facts, which the roll-up of daily figures must equal.
SELECT site_id, year(measure_date)::SMALLINT AS year, month(measure_date)::SMALLINT AS month,
    sum(good_flow) FILTER (is_full_hour)::DECIMAL(28, 6) AS total_flow,
    sum(weighed_speed) FILTER (is_full_hour) AS speed_numerator,
    sum(weight) FILTER (is_full_hour)::DECIMAL(28, 6) AS speed_weight,
    speed_numerator / speed_weight AS weighted_speed,
    count(good_flow) FILTER (is_full_hour) AS n_flow_hours,
    count(good_speed) FILTER (is_full_hour) AS n_speed_hours,
    count(*) FILTER (is_full_hour) AS n_full_hours,
    100 * n_flow_hours / nullif(n_full_hours, 0) AS flow_coverage,
    100 * n_speed_hours / nullif(n_full_hours, 0) AS speed_coverage
FROM weighed_facts
WHERE is_total
GROUP BY site_id, year, month
