"""The schema of a measurement export and the keys that identify a measurement."""

from lanewise.functions.parsing import FLAG, NUMBER, TEXT, TIME

# Each entry is (data portal column header, target field, field type).
_CORE_FIELD_SPECS = (
    ("id_meetlocatie", "site_id", TEXT),
    ("meet_index", "site_index", TEXT),
    ("start_meetperiode", "period_start", TIME),
    ("eind_meetperiode", "period_end", TIME),
    ("waarnemingen_intensiteit", "flow_obs", NUMBER),
    ("waarnemingen_snelheid", "speed_obs", NUMBER),
    ("gebruikte_minuten_intensiteit", "flow_minutes", NUMBER),
    ("gebruikte_minuten_snelheid", "speed_minutes", NUMBER),
    ("data_error_snelheid", "speed_error", FLAG),
    ("data_error_intensiteit", "flow_error", FLAG),
    ("gem_intensiteit", "flow_raw", NUMBER),
    ("gem_snelheid", "speed_raw", NUMBER),
    ("gewogen_gem_snelheid", "weighted_speed_raw", NUMBER),
    ("rijstrook_rijbaan", "lane", TEXT),
    ("voertuigcategorie", "vehicle_category", TEXT),
    ("technical_exclusion", "exclusion", TEXT),
    ("traffic_flow_deviation_exclusions", "deviation", TEXT),
)

# Optional columns that only some exports have. Unparseable values in these are treated as null.
_EXTRA_FIELD_SPECS = (
    ("rijrichting", "direction", TEXT),
    ("spreiding_intensiteit", "flow_spread", NUMBER),
    ("spreiding_snelheid", "speed_spread", NUMBER),
    ("incomplete_waarnemingen_intensiteit", "flow_incomplete", NUMBER),
    ("kwaliteitsindicator_intensiteit", "flow_indicator", NUMBER),
    ("type_referentiewaarde", "reference_type", TEXT),
    ("referentiewaarde_gem_intensiteit", "reference_flow", NUMBER),
    ("referentiewaarde_gem_snelheid", "reference_speed", NUMBER),
)

CORE_FIELDS = {field: field_type for _, field, field_type in _CORE_FIELD_SPECS}
EXTRA_FIELDS = {field: field_type for _, field, field_type in _EXTRA_FIELD_SPECS}
FIELD_MAP = {
    header: field for header, field, _ in _CORE_FIELD_SPECS + _EXTRA_FIELD_SPECS
}

REQUIRED_FIELDS = ("site_id", "site_index", "period_start", "period_end")
MEASUREMENT_KEY = (*REQUIRED_FIELDS, "lane", "vehicle_category")
# Sort key for the versions of a measurement; higher values are newer.
VERSION_ORDER = ("batch_time", "source_row_number", "batch_id")
SERIES_KEY = ("site_id", "site_index", "lane")

# The portal's all-vehicles category, the test upload that must be excluded from gold,
# and the valid batch and measurement quality statuses.
TOTAL_CATEGORY = "anyVehicle"
TEST_FILES = ("intensiteit_snelheid_test.csv",)
BATCH_STATUSES = ("registered", "loading", "loaded", "failed")
QUALITY_STATUSES = ("usable", "partial", "no_measurement", "data_error", "excluded")
