SELECT coalesce(final_site_id, site_id) AS location_id, measure_date,
    count(DISTINCT site_id) AS n_sites, count(good_flow) AS n_flow_hours,
    sum(good_flow)::DECIMAL(28, 6) AS flow_sum, sum(weighed_speed) / sum(weight) AS weighted_speed
FROM total_hours
LEFT JOIN site_succession USING (site_id)
GROUP BY ALL
