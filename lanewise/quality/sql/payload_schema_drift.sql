WITH exports AS (
    SELECT batch_id, export_name, batch_time, list_sort(list_distinct(list(payload_key))) AS names
    FROM ingestion_batches
    LEFT JOIN (SELECT DISTINCT batch_id, payload_key FROM payload_values) USING (batch_id)
    WHERE status = 'loaded' AND batch_id IN (SELECT batch_id FROM raw_records)
    GROUP BY ALL
), paired AS (
    SELECT *, lag(batch_id) OVER history AS previous_batch_id, lag(names) OVER history AS earlier
    FROM exports
    WINDOW history AS (PARTITION BY export_name ORDER BY batch_time, batch_id)
)
SELECT batch_id, export_name, len(names)::INT AS n_columns, previous_batch_id,
    if(earlier IS NULL, NULL, [name FOR name IN names IF name NOT IN earlier]) AS added,
    [name FOR name IN earlier IF name NOT IN names] AS removed
FROM paired
