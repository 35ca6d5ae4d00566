SELECT object_key, coalesce(p.batch_id, n.batch_id) AS batch_id,
    CASE WHEN NOT complete THEN 'short_read'
         WHEN action = 'conflict' THEN 'conflict'
         WHEN action = 'skip' THEN 'skipped'
         WHEN NOT resumable THEN 'refused'
         WHEN verdict <> 'ok' THEN 'failed'
         ELSE if(action = 'resume', 'resumed', 'loaded') END AS outcome,
    CASE WHEN outcome IN ('resumed', 'loaded') THEN 'loaded'
         ELSE if(outcome = 'failed', 'failed', ledger_status) END AS status,
    if(outcome IN ('resumed', 'loaded'), n_records, NULL) AS rows_loaded,
    if(outcome IN ('resumed', 'loaded'), greatest(n_records - coalesce(n_stored, 0), 0), NULL)
        AS rows_added
FROM plan_batches p
JOIN file_fingerprint USING (object_key)
JOIN csv_shape_check USING (object_key)
LEFT JOIN resume_points USING (object_key)
LEFT JOIN register_batches n USING (object_key)
