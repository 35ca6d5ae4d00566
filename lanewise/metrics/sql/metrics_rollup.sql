WITH copies AS (
    SELECT *,
        unnest(['month_site_lane', 'month_site', 'month', 'site_lane', 'site', 'all']) AS level
    FROM daily_total
)
SELECT level,
    if(level LIKE '%month%', date_trunc('month', measure_date)::DATE, NULL) AS month_start,
    if(level LIKE '%site%', c.site_id, NULL) AS site_id,
    if(level LIKE '%lane%', c.lane, NULL) AS lane,
    sum(flow_sum)::DECIMAL(28, 6) AS total_flow, sum(c.n_full_hours)::BIGINT AS n_full_hours,
    sum(speed_numerator) / sum(speed_weight) AS weighted_speed,
    100 * sum(n_flow_hours) / nullif(sum(c.n_full_hours), 0) AS flow_coverage,
    count(DISTINCT c.site_id) AS n_sites
FROM copies c
GROUP BY ALL
