SELECT site_id, site_index, lane, period_end AS gap_start,
    lead(period_start) OVER (PARTITION BY site_id, site_index, lane ORDER BY period_start) AS gap_end,
    date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS missing_hours
FROM total_hours
QUALIFY gap_end > gap_start
