WITH traffic AS (
    SELECT site_id, period_start, good_flow::DOUBLE AS flow, if(speed_usable, speed, NULL)::DOUBLE AS speed
    FROM total_hours
    UNION ALL
    SELECT site_id, period_start, if(flow >= 0, flow, NULL), if(speed >= 0, speed, NULL)
    FROM (SELECT DISTINCT * FROM corridor_hours) c
    ANTI JOIN total_hours t ON (t.site_id, t.site_index, t.period_start) = (c.site_id, c.site_index, c.period_start)
        AND t.lane IS NOT DISTINCT FROM c.lane
), readings AS (
    SELECT site_id, period_start, avg(speed) AS speed, if(count(flow) = count(*), sum(flow), NULL) AS flow
    FROM traffic WHERE speed IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT r.*, carriageway_id, position_m
    FROM readings r JOIN site_positions USING (site_id)
    WHERE valid_from IS NULL OR valid_from <= period_start::DATE
    QUALIFY row_number() OVER (PARTITION BY site_id, period_start ORDER BY position_version DESC) = 1
), gaps AS (
    SELECT *, lead(position_m) OVER along - position_m AS ahead, position_m - lag(position_m) OVER along AS behind
    FROM placed WHERE carriageway_id IS NOT NULL AND position_m IS NOT NULL
    WINDOW along AS (PARTITION BY carriageway_id, period_start ORDER BY position_m, site_id)
), covered AS (
    SELECT *, if(ahead <= 3000, ahead, 0) AS stretch, (stretch + if(behind <= 3000, behind, 0)) / 2 AS metres
    FROM gaps
)
SELECT carriageway_id, period_start, count(*) FILTER (stretch > 0) AS n_stretches, sum(stretch)::BIGINT AS length_m,
    if(bool_or(speed = 0), NULL, sum(0.06 * metres / nullif(speed, 0))) AS travel_minutes,
    sum(if(speed = 0, metres, 0)) AS standstill_m, sum(metres) FILTER (flow IS NOT NULL) AS flow_length_m,
    sum(flow * metres) / 1000 AS vehicle_km
FROM covered WHERE metres > 0
GROUP BY ALL
