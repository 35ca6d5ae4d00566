WITH sums AS (
    SELECT site_id, lane, measure_date, period_start, vehicle_category, sum(flow) AS flow
    FROM hourly_facts
    WHERE is_full_hour AND flow_usable
    GROUP BY ALL
)
SELECT c.site_id, c.lane, c.measure_date, c.vehicle_category, count(*) AS n_hours,
    sum(c.flow)::DECIMAL(28, 6) AS category_flow, sum(t.flow)::DECIMAL(28, 6) AS total_flow,
    sum(c.flow)::DOUBLE / nullif(sum(t.flow), 0) AS share
FROM sums c
JOIN sums t ON c.site_id = t.site_id AND c.period_start = t.period_start
    AND c.lane IS NOT DISTINCT FROM t.lane
WHERE c.vehicle_category <> 'anyVehicle' AND t.vehicle_category = 'anyVehicle'
GROUP BY ALL
