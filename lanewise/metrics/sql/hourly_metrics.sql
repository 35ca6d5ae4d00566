SELECT measure_date, measure_hour, vehicle_category, count(DISTINCT natural_key) AS n_hourly_records
FROM hourly_facts
GROUP BY ALL
