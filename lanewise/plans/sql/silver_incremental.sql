SELECT m.*, run AS added_in_run FROM silver_measurements m JOIN batch_runs USING (batch_id)
