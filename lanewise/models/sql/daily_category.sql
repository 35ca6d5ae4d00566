SELECT * EXCLUDE (n_full_hours, n_speed_hours, speed_weighted_mean, n_data_error, n_excluded)
FROM daily_figures
WHERE vehicle_category <> 'anyVehicle'
