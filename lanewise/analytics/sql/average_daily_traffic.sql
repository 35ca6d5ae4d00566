SELECT site_id, site_index, lane, date_trunc('month', measure_date)::DATE AS month_start,
    count(*) AS n_days, count(*) FILTER (n_flow_hours = 24) AS n_complete_days,
    avg(flow_sum) FILTER (n_flow_hours = 24 AND iso_weekday <= 5) AS workday_traffic,
    avg(flow_sum) FILTER (n_flow_hours = 24 AND iso_weekday > 5) AS weekend_traffic,
    (5 * workday_traffic + 2 * weekend_traffic) / 7 AS daily_traffic
FROM daily_total
WHERE measure_date IS NOT NULL AND site_id IS NOT NULL
GROUP BY site_id, site_index, lane, month_start
