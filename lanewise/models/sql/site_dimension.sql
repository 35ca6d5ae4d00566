WITH versions AS (
    SELECT DISTINCT * REPLACE (coalesce(valid_from, DATE '1970-01-01') AS valid_from)
    FROM site_versions
), closed AS (
    SELECT *, (
        SELECT min(h.valid_from) FROM versions h
        WHERE h.site_id = v.site_id AND h.site_version > v.site_version
    ) AS valid_to
    FROM versions v
)
SELECT site_id, site_version, valid_from, valid_to, valid_to IS NULL AS is_current,
    (valid_to <= valid_from) IS NOT TRUE AS ever_valid,
    site_name, road_number, direction, location_code, lane_count, latitude, longitude
FROM closed
