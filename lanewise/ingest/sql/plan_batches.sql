SELECT object_key,
    CASE WHEN batch_id IS NULL THEN 'load'
         WHEN checksum_sha256 IS DISTINCT FROM sha256(content) THEN 'conflict'
         ELSE if(status = 'loaded', 'skip', 'resume') END AS action,
    batch_id, status AS ledger_status
FROM export_files
LEFT JOIN ingestion_batches USING (object_key)
