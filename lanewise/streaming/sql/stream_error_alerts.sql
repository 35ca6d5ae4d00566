WITH placed AS (
    SELECT site_id, quality_status,
        time_bucket(INTERVAL 6 HOUR, period_start) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM silver_measurements
    WHERE site_id IS NOT NULL AND period_start IS NOT NULL
)
SELECT site_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_records,
    count(*) FILTER (quality_status IN ('data_error', 'no_measurement')) AS n_bad,
    n_bad / n_records AS bad_share
FROM placed
GROUP BY site_id, window_start
HAVING n_records >= 12 AND 4 * n_bad >= n_records
