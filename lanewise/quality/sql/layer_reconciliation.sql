WITH fates AS (
    SELECT batch_id,
        CASE WHEN status IS DISTINCT FROM 'loaded' THEN 'hidden'
             WHEN is_unreadable THEN 'quarantined'
             WHEN file_name = 'intensiteit_snelheid_test.csv' THEN 'test'
             WHEN record_id IN (SELECT record_id FROM hourly_facts) THEN 'current'
             ELSE 'superseded' END AS fate
    FROM record_fields
    LEFT JOIN ingestion_batches USING (batch_id)
)
SELECT batch_id, status, count(fate) AS n_raw,
    count(*) FILTER (fate = 'hidden') AS n_hidden,
    count(*) FILTER (fate = 'quarantined') AS n_quarantined,
    count(*) FILTER (fate = 'test') AS n_test,
    count(*) FILTER (fate = 'superseded') AS n_superseded,
    count(*) FILTER (fate = 'current') AS n_current
FROM fates
FULL JOIN ingestion_batches USING (batch_id)
GROUP BY ALL
