-- The data portal's column headers, with the field that each fills.
SELECT * FROM (VALUES
    ('id_meetlocatie', 'site_id', 'text'),
    ('meet_index', 'site_index', 'text'),
    ('start_meetperiode', 'period_start', 'time'),
    ('eind_meetperiode', 'period_end', 'time'),
    ('waarnemingen_intensiteit', 'flow_obs', 'number'),
    ('waarnemingen_snelheid', 'speed_obs', 'number'),
    ('gebruikte_minuten_intensiteit', 'flow_minutes', 'number'),
    ('gebruikte_minuten_snelheid', 'speed_minutes', 'number'),
    ('data_error_intensiteit', 'flow_error', 'flag'),
    ('data_error_snelheid', 'speed_error', 'flag'),
    ('gem_intensiteit', 'flow_raw', 'number'),
    ('gem_snelheid', 'speed_raw', 'number'),
    ('gewogen_gem_snelheid', 'weighted_speed_raw', 'number'),
    ('rijstrook_rijbaan', 'lane', 'text'),
    ('voertuigcategorie', 'vehicle_category', 'text'),
    ('technical_exclusion', 'exclusion', 'text'),
    ('traffic_flow_deviation_exclusions', 'deviation', 'text'),
    ('rijrichting', 'direction', 'extra'),
    ('spreiding_snelheid', 'speed_spread', 'extra'),
    ('type_referentiewaarde', 'reference_type', 'extra'),
    ('referentiewaarde_gem_intensiteit', 'reference_flow', 'extra'),
    ('referentiewaarde_gem_snelheid', 'reference_speed', 'extra')
) AS fields(payload_key, field, kind)
