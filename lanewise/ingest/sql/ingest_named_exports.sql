WITH stored AS (SELECT batch_id, count(*) AS n FROM raw_records GROUP BY batch_id)
SELECT object_key, coalesce(e.outcome, 'missing') AS outcome, b.status AS status_before,
    if(e.outcome IN ('loaded', 'resumed', 'failed'), 'loading', NULL) AS status_during,
    NULL::VARCHAR AS error_during, if(status_during IS NULL, NULL, coalesce(n, 0)) AS rows_during,
    coalesce(e.status, b.status) AS status_after,
    if(status_after = 'loaded', coalesce(n, 0) + rows_added, NULL) AS n_stored
FROM ingest_exports e
FULL JOIN ingestion_batches b USING (object_key)
LEFT JOIN stored ON stored.batch_id = b.batch_id
WHERE b.status IS DISTINCT FROM 'loaded'
