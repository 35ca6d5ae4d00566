SELECT * FROM daily_total
