SELECT site_id, site_index, lane, measure_date, hour_start, avg(flow) AS hour_flow,
    max(flow) AS quarter_flow, avg(flow) / nullif(max(flow), 0) AS peak_hour_factor
FROM quarter_hours
WHERE is_total AND site_id IS NOT NULL
GROUP BY site_id, site_index, lane, measure_date, hour_start
HAVING count(good_flow) = 4
QUALIFY row_number() OVER (
    PARTITION BY site_id, site_index, lane, measure_date ORDER BY sum(flow) DESC, hour_start
) = 1
