-- Sites in the area that are within about two kilometres of latitude, each with itself too.
WITH placed AS (
    SELECT site_id, road_number, radians(latitude) AS y, radians(longitude) AS x
    FROM current_sites
    WHERE latitude BETWEEN 50 AND 54 AND longitude BETWEEN 3 AND 8
)
SELECT a.site_id AS site_a, b.site_id AS site_b, a.road_number AS road_a, b.road_number AS road_b,
    2 * 6371000 * asin(sqrt(
        sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2
    )) AS distance_m
FROM placed a
JOIN placed b ON b.y BETWEEN a.y - 0.0004 AND a.y + 0.0004
