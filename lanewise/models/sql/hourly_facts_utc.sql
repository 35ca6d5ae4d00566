-- Every bound is tried with the winter and the summer offset, and the best pair is kept.
WITH bounds AS (
    SELECT record_id, unnest(['start', 'end']) AS side,
        unnest([period_start, period_end]) AS clock,
        regexp_extract(unnest([start_text, end_text]), '(Z|[+-]\d\d:\d\d)$') AS written
    FROM fact_versions
    JOIN record_extras USING (record_id)
    WHERE period_start IS NOT NULL AND period_end IS NOT NULL
), tried AS (
    SELECT *, timezone('UTC', clock - to_minutes(CASE written
            WHEN '' THEN guess
            WHEN 'Z' THEN 0
            ELSE (written[1] || '1')::INT * (60 * written[2:3]::INT + written[5:6]::INT) END
        )) AS instant,
        timezone('Europe/Amsterdam', instant) = clock AS fits
    FROM (SELECT *, unnest([60, 120]) AS guess FROM bounds)
), readings AS (
    SELECT record_id, side, instant
    FROM tried
    QUALIFY fits OR (guess = 60 AND NOT bool_or(fits) OVER (PARTITION BY record_id, side))
), periods AS (
    SELECT record_id, s.instant AS start_utc, e.instant AS end_utc,
        epoch_us(e.instant) - epoch_us(s.instant) AS length
    FROM readings s
    JOIN readings e USING (record_id)
    WHERE s.side = 'start' AND e.side = 'end'
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY if(length > 0, length, NULL) NULLS LAST, start_utc, end_utc
    ) = 1
)
SELECT site_id, site_index, start_utc, end_utc, lane, vehicle_category, record_id, flow, speed,
    quality_status, length = 3600000000 AS is_full_hour
FROM fact_versions
JOIN periods USING (record_id)
QUALIFY row_number() OVER (
    PARTITION BY site_id, site_index, start_utc, end_utc, lane, vehicle_category
    ORDER BY batch_time DESC, source_row_number DESC, batch_id DESC
) = 1
