WITH touched AS (
    SELECT measure_date, site_id, site_index, lane, max(run) AS last_run
    FROM fact_versions
    JOIN batch_runs USING (batch_id)
    WHERE is_total
    GROUP BY ALL
)
SELECT d.*, last_run
FROM daily_total d
JOIN touched t ON (d.measure_date, d.site_id, d.site_index, d.lane)
    IS NOT DISTINCT FROM (t.measure_date, t.site_id, t.site_index, t.lane)
