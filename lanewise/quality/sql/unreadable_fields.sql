SELECT batch_id, source_row_number, object_key, field, kind, text AS bad_text
FROM field_values
JOIN ingestion_batches USING (batch_id)
WHERE status = 'loaded' AND is_unreadable
