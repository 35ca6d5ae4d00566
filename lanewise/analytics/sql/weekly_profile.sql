SELECT site_id, site_index, lane, isodow(measure_date)::SMALLINT AS iso_weekday, measure_hour,
    count(good_flow) AS n_flow_hours, avg(good_flow) AS flow_mean,
    median(good_flow::DOUBLE) AS flow_median, sum(weighed_speed) / sum(weight) AS weighted_speed
FROM total_hours
GROUP BY ALL
