WITH arrivals AS (
    SELECT measure_date, count(DISTINCT batch_id) AS n_batches,
        date_diff('microsecond', period_end, timezone('Europe/Amsterdam', min(updated_at))) / 3.6e9
            AS delay
    FROM fact_versions
    WHERE period_start IS NOT NULL AND period_end IS NOT NULL
    GROUP BY natural_key, measure_date, period_end
)
SELECT measure_date, count(*) AS n_keys, count(*) FILTER (delay > 168) AS n_late,
    count(*) FILTER (n_batches > 1) AS n_redelivered,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_hours,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_hours,
    max(delay) AS max_hours
FROM arrivals
GROUP BY measure_date
