WITH ordered AS (
    SELECT request_id, unnest(list_distinct(site_ids)) AS site_id,
        timezone('Europe/Amsterdam', period_from)::DATE AS first_day,
        timezone('Europe/Amsterdam', period_to)::DATE AS last_day
    FROM export_requests
    WHERE period_from <= period_to
), counted AS (
    SELECT request_id, site_id, last_day - first_day + 1 AS days_ordered,
        (SELECT count(DISTINCT measure_date)
         FROM silver_measurements m JOIN ingestion_batches b USING (batch_id)
         WHERE b.request_id = o.request_id AND m.site_id = o.site_id
            AND measure_date BETWEEN first_day AND last_day) AS days_delivered,
        (SELECT count(DISTINCT measure_date)
         FROM hourly_facts f
         WHERE f.site_id = o.site_id AND measure_date BETWEEN first_day AND last_day) AS days_available
    FROM ordered o
)
SELECT *, days_delivered = days_ordered AS fulfilled FROM counted
