WITH months AS (
    SELECT month_start, site_id, sum(flow)::DECIMAL(28, 6) AS total_flow,
        count(DISTINCT measure_date) AS n_days
    FROM total_hours
    WHERE flow_usable
    GROUP BY ALL
)
SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY total_flow DESC, site_id)::INT AS position,
    site_id, site_name, road_number, total_flow, n_days
FROM months
LEFT JOIN current_sites USING (site_id)
QUALIFY position <= 10
