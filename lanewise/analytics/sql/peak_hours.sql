SELECT site_id, measure_date, lower(strftime(period_start, '%p')) AS half,
    period_start AS peak_start, flow AS peak_flow, n_series,
    flow::DOUBLE / nullif(sum(flow) OVER (PARTITION BY site_id, measure_date), 0) AS day_share
FROM site_flows
QUALIFY row_number() OVER (
    PARTITION BY site_id, measure_date, half ORDER BY flow DESC, period_start
) = 1
