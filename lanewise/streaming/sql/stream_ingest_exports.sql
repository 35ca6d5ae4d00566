WITH batches AS (
    SELECT * FROM ingestion_batches UNION ALL BY NAME SELECT * FROM register_batches
), ended AS (
    SELECT * FROM ingest_exports WHERE outcome IN ('loaded', 'resumed', 'failed')
)
SELECT object_key, file_name, checksum_sha256, coalesce(e.status, b.status) AS status,
    coalesce(e.rows_loaded, if(b.status = 'loaded', b.rows_loaded, NULL)) AS rows_loaded,
    coalesce(outcome = 'failed', error_message IS NOT NULL) AS has_error
FROM batches b
LEFT JOIN ended e USING (object_key)
