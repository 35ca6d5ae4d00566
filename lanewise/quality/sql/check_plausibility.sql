WITH measured AS (
    SELECT *, date_diff('microsecond', period_start, period_end) / 6e7 AS minutes
    FROM silver_measurements
    LEFT JOIN record_extras USING (record_id)
)
SELECT * FROM (
    SELECT unnest([
        if(len([x FOR x IN [flow_raw, speed_raw, weighted_speed_raw] IF x < 0 AND x <> -1]) > 0,
           'negative_mean', NULL),
        if(len([x FOR x IN [flow_obs, speed_obs, flow_minutes, speed_minutes]
                IF x < 0 AND x <> -1]) > 0, 'negative_count', NULL),
        if(minutes > 0 AND (flow_minutes > minutes OR speed_minutes > minutes),
           'minutes_exceed_period', NULL),
        if((flow_usable AND flow_obs = 0) OR (speed_usable AND speed_obs = 0),
           'no_observations', NULL),
        if(flow_error NOT IN (0, 1) OR speed_error NOT IN (0, 1), 'odd_error_flag', NULL),
        if(reference_type IS NULL AND (reference_flow IS NOT NULL OR reference_speed IS NOT NULL),
           'reference_without_type', NULL)
    ]) AS rule, record_id, batch_id, site_id, period_start
    FROM measured
)
WHERE rule IS NOT NULL
