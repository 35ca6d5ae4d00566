WITH running AS (
    SELECT site_id, month_start, weight, coalesce(weighted_speed, speed) AS value,
        sum(weight) OVER (PARTITION BY site_id, month_start ORDER BY value) AS reached,
        sum(weight) OVER (PARTITION BY site_id, month_start) AS whole
    FROM total_hours
    WHERE weight IS NOT NULL
)
SELECT site_id, month_start, count(*) AS n_hours, sum(weight)::DECIMAL(28, 6) AS total_weight,
    min(value) FILTER (100 * reached >= 15 * whole) AS v15,
    min(value) FILTER (100 * reached >= 50 * whole) AS v50,
    min(value) FILTER (100 * reached >= 85 * whole) AS v85
FROM running
GROUP BY ALL
