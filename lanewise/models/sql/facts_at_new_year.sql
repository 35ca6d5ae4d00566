-- The facts as they stood when 2025 began.
SELECT *
FROM fact_versions
WHERE updated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
QUALIFY version = max(version) OVER (PARTITION BY natural_key)
