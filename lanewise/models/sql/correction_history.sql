SELECT record_id, site_id, site_index, period_start, period_end, lane, vehicle_category, version,
    batch_time AS valid_from, lead(batch_time) OVER history AS valid_to,
    lead(version) OVER history IS NULL AS is_current, flow, speed, quality_status,
    CASE WHEN version = 1 THEN 'first'
         WHEN (flow, speed, quality_status)
              IS NOT DISTINCT FROM lag((flow, speed, quality_status)) OVER history THEN 'repeat'
         ELSE 'correction' END AS change,
    (flow - lag(flow) OVER history)::DECIMAL(18, 6) AS flow_change
FROM fact_versions
WINDOW history AS (PARTITION BY natural_key ORDER BY version)
