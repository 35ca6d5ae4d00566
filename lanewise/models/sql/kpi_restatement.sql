WITH earlier AS (
    SELECT measure_date, site_id, site_index, lane, count(*) AS n_delivered,
        count(*) FILTER (is_full_hour AND flow_usable) AS n_flow_hours,
        sum(flow) FILTER (is_full_hour AND flow_usable)::DECIMAL(28, 6) AS flow_sum,
        sum(weight)::DECIMAL(28, 6) AS speed_weight,
        sum(coalesce(weighted_speed, speed)::DOUBLE * weight) / sum(weight) AS speed
    FROM (
        SELECT *, if(is_full_hour AND speed_usable AND speed_obs > 0, speed_obs, NULL) AS weight
        FROM facts_at_new_year
        WHERE is_total
    )
    GROUP BY ALL
)
SELECT o.measure_date, o.site_id, o.site_index, o.lane,
    o.n_delivered AS old_n_delivered, n.n_delivered AS new_n_delivered,
    o.flow_sum AS old_flow_sum, n.flow_sum AS new_flow_sum,
    (n.flow_sum - o.flow_sum)::DECIMAL(28, 6) AS flow_change,
    o.speed AS old_speed, n.speed_weighted_mean AS new_speed
FROM earlier o
JOIN daily_total n ON (o.measure_date, o.site_id, o.site_index, o.lane)
    IS NOT DISTINCT FROM (n.measure_date, n.site_id, n.site_index, n.lane)
WHERE (o.n_delivered, o.n_flow_hours, o.flow_sum, o.speed_weight)
    IS DISTINCT FROM (n.n_delivered, n.n_flow_hours, n.flow_sum, n.speed_weight)
