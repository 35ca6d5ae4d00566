-- The first of the three replayed runs that sees each batch.
SELECT batch_id,
    CASE WHEN updated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
         WHEN updated_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 2
         ELSE 3 END AS run
FROM ingestion_batches
