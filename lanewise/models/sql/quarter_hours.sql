SELECT *, date_trunc('hour', period_start) AS hour_start
FROM weighed_facts
WHERE period_end = period_start + INTERVAL 15 MINUTE AND epoch_us(period_start) % 900000000 = 0
