SELECT * FROM site_versions
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY site_version DESC) = 1
