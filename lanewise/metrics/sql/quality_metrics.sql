SELECT year(measure_date)::SMALLINT AS year, month(measure_date)::SMALLINT AS month,
    count(*) AS n_delivered,
    count(*) FILTER (quality_status = 'data_error') AS n_data_error,
    count(*) FILTER (quality_status = 'excluded') AS n_excluded
FROM hourly_facts
WHERE is_total
GROUP BY ALL
