SELECT batch_id, object_key, status, count(payload) AS n_stored,
    coalesce(max(source_row_number), 1) AS last_row,
    n_stored + 1 = last_row AS resumable, if(resumable, last_row + 1, NULL) AS next_row
FROM ingestion_batches
LEFT JOIN raw_records USING (batch_id)
WHERE status <> 'loaded'
GROUP BY batch_id, object_key, status
