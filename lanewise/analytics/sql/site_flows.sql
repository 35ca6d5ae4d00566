-- The usable flow of every site and hour, over its indexes and lanes.
SELECT site_id, measure_date, period_start, sum(flow)::DECIMAL(28, 6) AS flow, count(*) AS n_series
FROM total_hours
WHERE flow_usable
GROUP BY ALL
