-- Facts with the values that count in sums and means; null where they don't count.
SELECT *,
    if(flow_usable, flow, NULL) AS good_flow,
    if(speed_usable, speed, NULL) AS good_speed,
    if(speed_usable AND speed_obs > 0, speed_obs, NULL) AS weight,
    coalesce(weighted_speed, speed)::DOUBLE * weight AS weighed_speed,
    date_trunc('month', measure_date)::DATE AS month_start
FROM hourly_facts
