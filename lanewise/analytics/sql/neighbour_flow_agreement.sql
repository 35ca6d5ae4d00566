WITH means AS (
    SELECT site_id, period_start, round(flow::DOUBLE / n_series, 10) AS flow FROM site_flows
)
SELECT site_a, site_b, road_a AS road_number, distance_m, count(*) AS n_hours,
    if(count(DISTINCT a.flow) > 1 AND count(DISTINCT b.flow) > 1, corr(a.flow, b.flow), NULL)
        AS correlation,
    sum(a.flow) / nullif(sum(b.flow), 0) AS flow_ratio
FROM site_distances
JOIN means a ON a.site_id = site_a
JOIN means b ON b.site_id = site_b AND a.period_start = b.period_start
WHERE site_a < site_b AND road_a = road_b AND distance_m <= 2000
GROUP BY ALL
HAVING count(*) >= 24
