SELECT 'orphan_record' AS rule, batch_id, source_row_number, NULL AS status
FROM raw_records ANTI JOIN ingestion_batches USING (batch_id)
UNION ALL
SELECT 'unknown_status', batch_id, NULL, status
FROM ingestion_batches
WHERE status NOT IN ('registered', 'loading', 'loaded', 'failed')
