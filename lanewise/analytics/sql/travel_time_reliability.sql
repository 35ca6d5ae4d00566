SELECT site_id, site_index, lane, month_start, free_speed, count(*) AS n_hours,
    count(*) FILTER (speed = 0) AS n_standstill_hours,
    avg(stretch) FILTER (speed > 0) AS travel_time_index,
    list(stretch ORDER BY stretch)[(95 * count(*) + 99) // 100] AS planning_time_index,
    sum(good_flow * greatest(1 / nullif(speed, 0)::DOUBLE - 1 / nullif(free_speed, 0)::DOUBLE, 0))
        FILTER (speed > 0 AND free_speed > 0) AS lost_hours_per_km
FROM (
    SELECT *, if(speed = 0, 'inf'::DOUBLE, greatest(free_speed::DOUBLE / nullif(speed, 0), 1)) AS stretch
    FROM free_speed_hours
)
GROUP BY ALL
