WITH withdrawn AS (
    SELECT batch_id FROM ingestion_batches
    WHERE strftime(timezone('UTC', batch_time), '%Y-%m') = '2025-01'
), remaining AS (
    SELECT * FROM fact_versions ANTI JOIN withdrawn USING (batch_id)
    QUALIFY version = max(version) OVER (PARTITION BY natural_key)
)
SELECT f.site_id, f.site_index, f.period_start, f.period_end, f.lane, f.vehicle_category,
    f.record_id AS old_record_id, if(r.record_id IS NULL, 'removed', 'restored') AS outcome,
    r.record_id AS new_record_id, r.flow, r.speed, r.quality_status
FROM hourly_facts f
JOIN withdrawn USING (batch_id)
LEFT JOIN remaining r USING (natural_key)
