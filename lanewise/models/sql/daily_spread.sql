WITH hours AS (
    SELECT *, if(speed_spread >= 0, weight, NULL)::DOUBLE AS w
    FROM total_hours
    JOIN record_extras USING (record_id)
), centred AS (
    SELECT *, speed - sum(w * speed) OVER day / sum(w) OVER day AS difference
    FROM hours
    WINDOW day AS (PARTITION BY site_id, site_index, lane, measure_date)
)
SELECT site_id, site_index, lane, measure_date,
    min(good_flow) AS flow_min, max(good_flow) AS flow_max, stddev_samp(good_flow) AS flow_stddev,
    count(w) AS n_spread_hours,
    sqrt(sum(w * (speed_spread::DOUBLE ** 2 + difference ** 2)) / sum(w)) AS speed_pooled_stddev
FROM centred
GROUP BY ALL
