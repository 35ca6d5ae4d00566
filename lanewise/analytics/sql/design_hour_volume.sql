WITH delivered AS (
    SELECT site_id, year(measure_date)::SMALLINT AS year, period_start, count(*) AS n_series,
        count(good_flow) AS n_usable, sum(good_flow)::DECIMAL(28, 6) AS flow
    FROM total_hours
    GROUP BY ALL
), usual AS (
    SELECT site_id, year, n_series AS n_usual, sum(count(*)) OVER (PARTITION BY site_id, year) AS n_delivered
    FROM delivered
    GROUP BY site_id, year, n_series
    QUALIFY row_number() OVER (PARTITION BY site_id, year ORDER BY count(*) DESC, n_series DESC) = 1
), complete AS (
    SELECT *, flow::DOUBLE / count(*) OVER (PARTITION BY site_id, year, hour(period_start)) AS day_part
    FROM delivered JOIN usual USING (site_id, year)
    WHERE n_usable >= n_usual
)
SELECT site_id, year, count(flow) AS n_hours, n_hours / u.n_delivered AS lane_coverage,
    n_hours / 24 / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS year_coverage,
    list(period_start ORDER BY flow DESC, period_start)[30] AS design_hour,
    list(flow ORDER BY flow DESC)[30] AS design_flow, max(flow) AS max_flow,
    if(count(DISTINCT hour(period_start)) = 24, design_flow / nullif(sum(day_part), 0), NULL) AS k_factor,
    k_factor IS NOT NULL AND n_hours >= 672 AS reliable
FROM usual u LEFT JOIN complete USING (site_id, year)
GROUP BY site_id, year, u.n_delivered
