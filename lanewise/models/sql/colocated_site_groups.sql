WITH RECURSIVE reached AS (
    SELECT site_a AS site_id, site_b AS other FROM site_distances WHERE site_a = site_b
    UNION
    SELECT site_id, site_b FROM reached JOIN site_distances ON site_a = other AND distance_m <= 100
)
SELECT site_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY site_id
