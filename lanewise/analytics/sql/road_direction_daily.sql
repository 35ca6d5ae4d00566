WITH placed AS (
    SELECT h.*, road_number, direction
    FROM total_hours h
    LEFT JOIN site_versions v ON v.site_id = h.site_id
        AND coalesce(valid_from, DATE '-infinity') <= measure_date
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY site_version DESC) = 1
)
SELECT measure_date, road_number, direction, count(DISTINCT site_id) AS n_sites,
    count(*) AS n_hours, count(good_flow) AS n_flow_hours, avg(good_flow) AS flow_mean,
    sum(weighed_speed) / sum(weight) AS weighted_speed
FROM placed
GROUP BY ALL
