SELECT vehicle_category, year, iso_week, sum(flow_sum)::DECIMAL(28, 6) AS category_flow,
    sum(d.speed_numerator) AS speed_numerator, sum(d.speed_weight)::DECIMAL(28, 6) AS speed_weight,
    sum(d.speed_numerator) / sum(d.speed_weight) AS weighted_speed
FROM daily_category d
GROUP BY ALL
