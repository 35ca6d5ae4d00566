WITH unknown AS (
    SELECT *, sha256(checksum_sha256 || object_key) AS id
    FROM export_files
    JOIN file_fingerprint USING (object_key)
    WHERE complete AND object_key NOT IN (SELECT object_key FROM ingestion_batches)
)
SELECT format('{}-{}-5{}-8{}-{}', id[1:8], id[9:12], id[13:15], id[16:18], id[19:30]) AS batch_id,
    request_id, coalesce(export_name, 'intensiteit-snelheid-export') AS export_name,
    object_key, string_split(object_key, '/')[-1] AS file_name, checksum_sha256,
    period_from, period_to,
    coalesce(aggregation_period, 'uur') AS aggregation_period,
    coalesce(aggregation_variant, 'ongewogen') AS aggregation_variant,
    completeness_included IS TRUE AS completeness_included,
    uploaded_at AS batch_time, 0::BIGINT AS rows_read, 0::BIGINT AS rows_loaded, 'loading' AS status
FROM unknown
LEFT JOIN export_requests USING (request_id)
