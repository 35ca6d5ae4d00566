SELECT site_id, site_index, period_start, period_end, lane, vehicle_category,
    record_id, flow, speed, quality_status,
    CASE WHEN run = 1 THEN 'kept'
         WHEN min(run) OVER (PARTITION BY natural_key) = 1 THEN 'replaced'
         ELSE 'inserted' END AS change
FROM fact_versions
JOIN batch_runs USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY natural_key ORDER BY run > 1 DESC, version DESC) = 1
