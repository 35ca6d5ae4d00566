WITH declared AS (
    SELECT batch_id, timezone('Europe/Amsterdam', period_from) AS declared_from,
        timezone('Europe/Amsterdam', period_to) AS declared_to
    FROM ingestion_batches
    WHERE status = 'loaded'
)
SELECT batch_id, declared_from, declared_to, count(period_start) AS n_records,
    min(period_start) AS first_start, max(period_start) AS last_start,
    count(*) FILTER (period_start < declared_from) AS n_before,
    count(*) FILTER (period_start > declared_to) AS n_after,
    n_before = 0 AND n_after = 0 AS within_period
FROM declared
LEFT JOIN silver_measurements USING (batch_id)
GROUP BY batch_id, declared_from, declared_to
