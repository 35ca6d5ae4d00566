SELECT row_number() OVER (ORDER BY measure_date DESC, total_flow DESC NULLS LAST, site_id, lane)::INT
    AS position, *
FROM (
    SELECT measure_date, site_id, lane, sum(flow_sum)::DECIMAL(28, 6) AS total_flow,
        sum(speed_numerator) / sum(speed_weight) AS weighted_speed
    FROM daily_total
    WHERE measure_date BETWEEN '2024-11-01' AND '2025-03-31'
        AND site_id IS NOT NULL AND lane IN ('lane1', 'lane2')
    GROUP BY ALL
)
QUALIFY position <= 5000
