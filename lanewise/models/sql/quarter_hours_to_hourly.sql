SELECT site_id, site_index, lane, vehicle_category, hour_start,
    count(*) AS n_quarters, count(good_flow) AS n_flow_quarters,
    if(count(good_flow) = 4, avg(good_flow), NULL) AS flow,
    sum(weighed_speed) / sum(weight) AS speed
FROM quarter_hours
GROUP BY ALL
