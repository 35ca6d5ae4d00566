SELECT site_id, site_index, lane, period_start, record_id, flow, speed, quality_status,
    date_diff('microsecond', period_start, max(period_start) OVER ()) / 3.6e9 AS hours_behind,
    hours_behind > 24 AS silent
FROM total_hours
QUALIFY period_start = max(period_start) OVER (PARTITION BY site_id, site_index, lane)
