SELECT CASE
        WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
            THEN 'coordinates_missing'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'coordinates_invalid'
        WHEN latitude NOT BETWEEN 50 AND 54 OR longitude NOT BETWEEN 3 AND 8 THEN 'outside_area'
    END AS rule, site_id, site_version
FROM site_versions
WHERE rule IS NOT NULL
UNION
SELECT 'unknown_successor', site_id, site_version
FROM site_versions
WHERE successor_id NOT IN (SELECT site_id FROM site_versions)
UNION
SELECT 'unregistered', site_id, NULL
FROM silver_measurements ANTI JOIN site_versions USING (site_id)
WHERE site_id IS NOT NULL
