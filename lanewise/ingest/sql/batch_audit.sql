SELECT row_number() OVER (ORDER BY batch_time DESC, batch_id) AS position, *,
    (rows_read = n_stored AND rows_loaded = n_stored) IS TRUE AS counts_agree
FROM (
    SELECT batch_id, file_name, checksum_sha256, rows_read, rows_loaded, status, batch_time,
        count(payload) AS n_stored
    FROM ingestion_batches
    LEFT JOIN raw_records USING (batch_id)
    GROUP BY ALL
)
