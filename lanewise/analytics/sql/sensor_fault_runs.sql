WITH marked AS (
    SELECT *, if(lag((period_end, good_flow)) OVER series
                 IS NOT DISTINCT FROM (period_start, good_flow), NULL, period_start) AS opening
    FROM total_hours
    WINDOW series AS (PARTITION BY site_id, site_index, lane ORDER BY period_start)
), grouped AS (
    SELECT *, max(opening) OVER (PARTITION BY site_id, site_index, lane ORDER BY period_start)
        AS run_start
    FROM marked
)
SELECT site_id, site_index, lane, run_start, max(period_end) AS run_end,
    if(flow_usable, 'stuck', 'outage') AS kind, count(*) AS n_hours, good_flow AS stuck_flow
FROM grouped
WHERE NOT flow_usable OR flow > 0
GROUP BY ALL
HAVING count(*) >= 3
