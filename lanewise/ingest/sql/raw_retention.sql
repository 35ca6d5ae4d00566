WITH counted AS (
    SELECT *, max(epoch_us(updated_at)) OVER () - epoch_us(updated_at) AS age,
        (SELECT count(*) FROM raw_records r WHERE r.batch_id = b.batch_id) AS n_records,
        (SELECT count(*) FROM hourly_facts f WHERE f.batch_id = b.batch_id) AS n_facts
    FROM ingestion_batches b
)
SELECT batch_id,
    if(status = 'loaded' AND n_facts = 0 AND age > 30 * 86400000000, 'archive', 'keep') AS action,
    n_records, n_facts,
    if(action = 'keep', n_records, 0) AS n_live, if(action = 'keep', 0, n_records) AS n_archived
FROM counted
