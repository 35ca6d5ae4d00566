WITH measured AS (
    SELECT batch_id, count(*) AS n_silver,
        count(*) FILTER (site_id IS NULL OR site_index IS NULL OR (period_start < period_end) IS NOT TRUE) AS n_bad
    FROM silver_measurements
    GROUP BY batch_id
), judged AS (
    SELECT batch_id, n_raw, coalesce(n_bad, 0) AS n_offending, coalesce(n_silver, 0) AS n_silver_before,
        CASE WHEN status IS NULL THEN 'unlisted'
             WHEN status NOT IN ('registered', 'loading', 'loaded', 'failed') THEN 'unknown_status'
             WHEN n_bad > 0 THEN 'bad_measurements' END AS reason
    FROM ingestion_batches
    FULL JOIN (SELECT batch_id, count(*) AS n_raw FROM raw_records GROUP BY batch_id) USING (batch_id)
    LEFT JOIN measured USING (batch_id)
), winners AS (
    SELECT batch_id FROM fact_versions JOIN judged USING (batch_id)
    WHERE reason IS NULL
    QUALIFY version = max(version) OVER (PARTITION BY natural_key)
)
SELECT batch_id, reason, n_offending, if(reason IS NULL, 0, coalesce(n_raw, 0)) AS n_set_aside,
    n_silver_before, if(reason IS NULL, n_silver_before, 0) AS n_silver_after,
    (SELECT count(*) FROM winners WHERE winners.batch_id = judged.batch_id) AS n_facts
FROM judged
