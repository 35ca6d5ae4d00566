WITH tested AS (
    SELECT 'ingestion_batches' AS table_name, to_json(t) AS line
    FROM (SELECT batch_id, object_key, status FROM ingestion_batches) t
    UNION ALL SELECT 'raw_records', to_json(t)
    FROM (SELECT batch_id, source_row_number, payload FROM raw_records) t
    UNION ALL SELECT 'silver_measurements', to_json(t) FROM (
        SELECT record_id, batch_id, source_row_number, site_id, period_start, period_end,
            quality_status
        FROM silver_measurements) t
    UNION ALL SELECT 'site_summary', to_json(t) FROM (SELECT site_id, site_index FROM site_summary) t
    UNION ALL SELECT 'status_daily', to_json(t)
    FROM (SELECT measure_date, quality_status FROM status_daily) t
    UNION ALL SELECT 'hourly_facts', to_json(t) FROM (
        SELECT natural_key, site_id, site_index, period_start, period_end, is_total, quality_status
        FROM hourly_facts) t
    UNION ALL SELECT 'daily_total', to_json(t) FROM (SELECT measure_date, site_id FROM daily_total) t
    UNION ALL SELECT 'daily_category', to_json(t)
    FROM (SELECT measure_date, site_id, vehicle_category FROM daily_category) t
    UNION ALL SELECT 'daily_quality', to_json(t) FROM (SELECT measure_date FROM daily_quality) t
), value_counts AS (
    SELECT table_name, column_name, line ->> column_name AS value, count(*) AS n
    FROM (SELECT *, unnest(json_keys(line)) AS column_name FROM tested)
    GROUP BY ALL
), results AS (
    SELECT table_name, 'not_null' AS check_name, column_name,
        sum(if(value IS NULL, n, 0))::BIGINT AS n_failures
    FROM value_counts GROUP BY ALL
    UNION ALL
    SELECT table_name, 'unique', column_name, count(value) FILTER (n > 1)
    FROM value_counts
    WHERE table_name || '.' || column_name IN (
        'ingestion_batches.batch_id', 'ingestion_batches.object_key',
        'silver_measurements.record_id', 'hourly_facts.natural_key', 'daily_quality.measure_date')
    GROUP BY ALL
    UNION ALL
    SELECT 'ingestion_batches', 'accepted_values', 'status', count(DISTINCT status)
    FROM ingestion_batches WHERE status NOT IN ('registered', 'loading', 'loaded', 'failed')
    UNION ALL
    SELECT 'silver_measurements', 'accepted_values', 'quality_status', count(DISTINCT quality_status)
    FROM silver_measurements
    WHERE quality_status NOT IN ('usable', 'partial', 'no_measurement', 'data_error', 'excluded')
    UNION ALL
    SELECT 'raw_records', 'relationships', 'batch_id', count(*)
    FROM raw_records ANTI JOIN ingestion_batches USING (batch_id)
    UNION ALL
    SELECT 'silver_measurements', 'period_order', NULL, count(*)
    FROM silver_measurements WHERE period_start >= period_end
    UNION ALL
    SELECT 'hourly_facts', 'no_test_file', NULL, count(*)
    FROM hourly_facts WHERE file_name = 'intensiteit_snelheid_test.csv'
    UNION ALL
    SELECT 'hourly_facts', 'total_flag', NULL, count(*)
    FROM hourly_facts WHERE is_total <> ((vehicle_category = 'anyVehicle') IS TRUE)
    UNION ALL
    SELECT 'daily_category', 'no_total_category', NULL, count(*)
    FROM daily_category WHERE vehicle_category = 'anyVehicle'
)
SELECT *, n_failures = 0 AS passed FROM results
