WITH centred AS (
    SELECT *, count(*) OVER peers AS n_peers, quantile_disc(flow, 0.5) OVER peers AS typical_flow
    FROM total_hours
    WHERE flow_usable
    WINDOW peers AS (PARTITION BY site_id, site_index, lane, measure_hour, isodow(measure_date) > 5)
)
SELECT site_id, site_index, lane, period_start, flow, typical_flow,
    (quantile_disc(abs(flow - typical_flow), 0.5) OVER peers)::DECIMAL(18, 6) AS mad,
    (flow - typical_flow)::DOUBLE / nullif(mad, 0) AS score, deviation IS NOT NULL AS explained
FROM centred
WINDOW peers AS (PARTITION BY site_id, site_index, lane, measure_hour, isodow(measure_date) > 5)
QUALIFY n_peers >= 8 AND mad > 0 AND abs(flow - typical_flow) > 6 * mad::DECIMAL(28, 6)
