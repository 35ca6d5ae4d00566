SELECT site_id, site_index, period_start, period_end, lane, vehicle_category,
    record_id, measure_date, flow, speed, quality_status, backfilled
FROM (
    SELECT *, true AS backfilled FROM hourly_facts
    UNION ALL BY NAME
    SELECT *, false AS backfilled FROM facts_at_new_year
)
WHERE backfilled = ((measure_date BETWEEN '2024-12-01' AND '2024-12-31') IS TRUE)
