WITH holes AS (
    SELECT *, lead(flow) OVER series AS next_flow,
        date_diff('microsecond', period_start, lead(period_start) OVER series) / 3.6e9 AS apart
    FROM total_hours
    WHERE flow_usable
    WINDOW series AS (PARTITION BY site_id, site_index, lane ORDER BY period_start)
    QUALIFY apart IN (2, 3, 4, 5, 6, 7)
)
SELECT site_id, site_index, lane, period_start + to_hours(step) AS period_start,
    (flow::DOUBLE * (apart - step) + next_flow::DOUBLE * step) / apart AS flow_estimate,
    apart::INT - 1 AS gap_hours
FROM (SELECT *, unnest(range(1, apart::INT)) AS step FROM holes)
