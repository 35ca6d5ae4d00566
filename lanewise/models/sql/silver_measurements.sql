SELECT *,
    period_start::DATE AS measure_date,
    hour(period_start)::SMALLINT AS measure_hour,
    coalesce(
        if(exclusion IS NOT NULL, 'excluded', NULL),
        if(1 IN (flow_error, speed_error), 'data_error', NULL),
        ['usable', 'partial', 'no_measurement'][1 + (flow IS NULL)::INT + (speed IS NULL)::INT]
    ) AS quality_status,
    NOT (flow IS NULL OR (flow_error <> 0) IS TRUE OR flow_excluded) AS flow_usable,
    NOT (speed IS NULL OR (speed_error <> 0) IS TRUE OR speed_excluded) AS speed_usable
FROM staged_records
