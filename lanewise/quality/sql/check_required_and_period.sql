SELECT * FROM (
    SELECT unnest([
        if(site_id IS NULL, 'site_id_null', NULL),
        if(site_index IS NULL, 'site_index_null', NULL),
        if(period_start IS NULL, 'period_start_null', NULL),
        if(period_end IS NULL, 'period_end_null', NULL),
        if(period_start >= period_end, 'period_order', NULL)
    ]) AS rule, record_id, object_key, source_row_number, site_id, period_start, period_end
    FROM silver_measurements
)
WHERE rule IS NOT NULL
