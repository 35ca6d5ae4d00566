-- The hours with a usable speed, each with the free speed of its series.
WITH ranked AS (
    SELECT *, 100 * count(*) OVER (series ORDER BY speed) >= 85 * count(*) OVER series AS is_fast
    FROM total_hours
    WHERE speed_usable
    WINDOW series AS (PARTITION BY site_id, site_index, lane)
)
SELECT *, min(speed) FILTER (is_fast) OVER (PARTITION BY site_id, site_index, lane) AS free_speed
FROM ranked
