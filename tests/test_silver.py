"""Parsing, staging and quality classification of records."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from lanewise.functions.expressions import literal
from lanewise.functions.parsing import parse_json_object
from lanewise.models import silver
from lanewise.models.fields import FIELD_MAP
from tests.builders import (
    batch,
    make_df,
    measurements,
    make_reading,
    sources,
    collect_sorted,
)

# The malformed values in this module are synthetic test data.
PARSING_CASES = {
    "flow_raw": (
        {
            " 12 ": Decimal(12),
            "+.5": Decimal("0.5"),
            "7.": Decimal(7),
            "1.5E+2": Decimal(150),
            "0.0000005": Decimal("0.000001"),
            "-0.0000005": Decimal("-0.000001"),
            "0.00000049999999999999999999999999999999999999999": Decimal(0),
            "999999999999.9999994": Decimal("999999999999.999999"),
            "0" * 50 + "1": Decimal(1),
            "0e99": Decimal(0),
            "1e-999999999": Decimal(0),
            "  ": None,
        },
        [
            "71,5",
            "1e12",
            "999999999999.9999995",
            "1e99999999999",
            ".",
            "-",
            "1\n",
            "\t1",
            "１",
            "1d",
            "1|1",
        ],
    ),
    "flow_error": (
        {"+1": 1, "-32768": -32768, "000000000000000000002": 2, "": None},
        ["0.0", "32768", "1e0", "true", "9" * 30],
    ),
    "period_start": (
        {
            "2024-02-29 23:59": datetime(2024, 2, 29, 23, 59),
            "2025-03-30T01:30Z": datetime(2025, 3, 30, 1, 30),
            "2025-03-30 02:30-15:59": datetime(2025, 3, 30, 2, 30),
            "2025-01-31T00:00:59.000001+01:00": datetime(2025, 1, 31, 0, 0, 59, 1),
        },
        [
            "2025-02-29 00:00",
            "2024-02-30 00:00",
            "2025-04-31 00:00",
            "0000-01-01 00:00",
            "2025-01-01",
            "2025-1-1 00:00",
            "2025-01-01 24:00",
            "2025-01-01 00:00:60",
            "2025-01-01 00:00:00.1234567",
            "2025-01-01 00:00+16:00",
            "2025-01-01 00:00+0100",
            "2025-01-01t00:00",
        ],
    ),
}


@pytest.mark.parametrize("field", PARSING_CASES)
def test_values_are_parsed_or_reported_as_parse_errors(spark, field):
    valid_cases, invalid_values = PARSING_CASES[field]
    payloads = [
        make_reading(**{field: text}) for text in [*valid_cases, *invalid_values]
    ]
    raw_fields_df = silver.field_texts(*sources(spark, (batch("b"), payloads)))

    parsed_df = (
        silver.staged_records(raw_fields_df).orderBy("source_row_number").select(field)
    )
    assert parsed_df.toArrow()[field].to_pylist() == list(valid_cases.values())
    errors_df = silver.explode_parse_errors(
        silver.get_unparseable_records(raw_fields_df)
    )
    assert [
        row[1:]
        for row in collect_sorted(errors_df, "source_row_number", "field", "bad_text")
    ] == [(field, text) for text in invalid_values]


@pytest.mark.parametrize(
    ("schema", "deepest"),
    [
        ("'site string'", 5_000),
        ("'map<string, string>'", 1_000),
        pytest.param(
            "'map<string, string>'",
            5_000,
            marks=pytest.mark.xfail(
                strict=True, reason="Spark cannot return so deep a value as text."
            ),
        ),
    ],
)
def test_payload_must_be_single_json_object_at_any_nesting_depth(
    spark, schema, deepest
):
    def make_payload(depth: int) -> str:
        return (
            '{"extra": ' * depth
            + json.dumps('}"{{\\')
            + "}" * (depth - 1)
            + ', "site": "A"}'
        )

    valid = [f" {make_payload(depth)}\n" for depth in (2, 8, 9, 500, deepest)]
    # Synthetic payloads, deliberately malformed.
    malformed = [
        make_payload(9)[:-1],
        f"[{make_payload(9)}]",
        *(make_payload(9) + suffix for suffix in ("}", "{}", " x", '"}', "}{}{}")),
    ]
    df = make_df(
        spark, list(enumerate([*valid, *malformed, "", None])), "n int, payload string"
    )
    actual = collect_sorted(df, "n", f"{parse_json_object('payload', schema)}['site']")
    assert [site for _, site in actual] == ["A"] * len(valid) + [None] * (
        len(malformed) + 2
    )


def test_status_and_usability_are_independent(spark):
    cases = [
        ({}, ("usable", True, True)),
        ({"flow_raw": 0, "speed_raw": -1}, ("partial", True, False)),
        ({"flow_raw": -1, "speed_raw": ""}, ("no_measurement", False, False)),
        ({"flow_error": 1}, ("data_error", False, True)),
        ({"flow_error": 2}, ("usable", False, True)),
        ({"flow_error": 1, "exclusion": "v"}, ("excluded", False, False)),
        ({"exclusion": "cat"}, ("excluded", True, True)),
        ({"exclusion": "i, v"}, ("excluded", False, True)),
    ]
    measurements_df = measurements(
        spark, [make_reading(**overrides) for overrides, _ in cases]
    )
    actual = collect_sorted(
        measurements_df,
        "source_row_number",
        "quality_status",
        "flow_usable",
        "speed_usable",
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_renamed_header_can_map_to_same_field(spark):
    payloads = [
        make_reading(site_index=4),
        make_reading(site_index=" ", **{"Index `nr.`": " 5"}),
    ]
    field_map = FIELD_MAP | {"Index `nr.`": "site_index"}
    actual_df = silver.measurements(*sources(spark, (batch("b"), payloads)), field_map)
    assert collect_sorted(actual_df, "site_index") == [("4",), ("5",)]


def test_field_map_allows_missing_fields_and_rejects_unknown_fields(spark):
    source_dfs = sources(spark, (batch("b"), [make_reading(flow_raw="?")]))
    actual_df = silver.measurements(*source_dfs, {"id_meetlocatie": "site_id"})
    assert collect_sorted(actual_df, "site_id", "flow") == [("A", None)]
    with pytest.raises(ValueError, match="colour"):
        silver.measurements(*source_dfs, {"kleur": "colour"})


def test_sql_literal_round_trips_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "line\nbreak",
        '"',
        "\\u0041",
        None,
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
