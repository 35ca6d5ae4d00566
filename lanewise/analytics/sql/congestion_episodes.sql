WITH marked AS (
    SELECT *, if(lag(period_end) OVER series = period_start, NULL, period_start) AS opening
    FROM free_speed_hours
    WHERE speed < 0.6 * free_speed::DECIMAL(28, 6)
    WINDOW series AS (PARTITION BY site_id, site_index, lane ORDER BY period_start)
), grouped AS (
    SELECT *, max(opening) OVER (PARTITION BY site_id, site_index, lane ORDER BY period_start)
        AS episode_start
    FROM marked
)
SELECT site_id, site_index, lane, episode_start, max(period_end) AS episode_end,
    count(*) AS n_hours, free_speed, min(speed) AS min_speed,
    sum(good_flow)::DECIMAL(28, 6) AS vehicles
FROM grouped
GROUP BY ALL
