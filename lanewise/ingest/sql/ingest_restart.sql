WITH loaded AS (
    SELECT batch_id, object_key FROM ingestion_batches WHERE status = 'loaded'
    UNION
    SELECT batch_id, object_key FROM ingest_exports WHERE status = 'loaded'
), stored AS (
    SELECT object_key, source_row_number, try(payload::JSON::MAP(VARCHAR, VARCHAR)) AS fields
    FROM raw_records
    JOIN loaded USING (batch_id)
    UNION ALL
    SELECT object_key, source_row_number, map(headers, cells)
    FROM csv_scan
    JOIN ingest_exports USING (object_key)
    WHERE source_row_number > 1 + rows_loaded - rows_added
)
SELECT object_key, source_row_number, fields['id_meetlocatie'] AS site_text,
    fields['start_meetperiode'] AS start_text, fields['gem_intensiteit'] AS flow_text
FROM stored
