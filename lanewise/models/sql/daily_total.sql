SELECT * EXCLUDE (vehicle_category) FROM daily_figures WHERE vehicle_category = 'anyVehicle'
