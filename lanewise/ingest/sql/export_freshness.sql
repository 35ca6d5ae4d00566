WITH exports AS (
    SELECT export_name, count(*) FILTER (status = 'loaded') AS n_loaded,
        count(*) - n_loaded AS n_unfinished,
        max(updated_at) FILTER (status = 'loaded') AS last_loaded_at,
        (epoch_us(max(max(updated_at)) OVER ()) - epoch_us(last_loaded_at)) / 3.6e9 AS silent_hours,
        list_sort(list(DISTINCT epoch_us(updated_at)) FILTER (status = 'loaded')) AS loads
    FROM ingestion_batches
    GROUP BY export_name
), paced AS (
    SELECT *, list_sort([(loads[n + 1] - loads[n]) / 3.6e9 FOR n IN range(1, len(loads))]) AS pauses
    FROM exports
)
SELECT * EXCLUDE (loads, pauses),
    pauses[(50 * len(pauses) + 99) // 100] AS median_pause_hours,
    pauses[(95 * len(pauses) + 99) // 100] AS p95_pause_hours,
    coalesce(silent_hours > p95_pause_hours, false) AS overdue
FROM paced
