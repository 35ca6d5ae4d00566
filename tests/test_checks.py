"""Verify that data quality checks report correct failure counts and return the failing rows."""

from pyspark.sql import functions as F

from lanewise.models import gold
from lanewise.quality import rules
from lanewise.quality.checks import AcceptedValues, NotNull, Relationship, Unique
from lanewise.quality.suite import get_failing_rows, run_suite
from tests.builders import (
    HOUR,
    MONDAY,
    make_df,
    measurements,
    make_reading,
    collect_sorted,
)


def test_each_check_type_counts_failures_and_returns_failing_rows(spark):
    values = ["ok", "ok", "OK", "OK", "OK", "other", None, None]
    tables = {
        "child": make_df(spark, list(enumerate(values)), "id int, code string"),
        "parent": make_df(spark, [("ok",), (None,)], "code string"),
    }
    suite = {
        "child": [
            NotNull("code"),
            Unique("code"),
            AcceptedValues("code", ["ok"]),
            Relationship("code", "parent"),
        ]
    }
    expected = {
        "accepted_values": (2, [2, 3, 4, 5]),
        "not_null": (2, [6, 7]),
        "relationships": (4, [2, 3, 4, 5]),
        "unique": (2, [0, 1, 2, 3, 4]),
    }
    results = collect_sorted(
        run_suite(tables, suite), "check_name", "n_failures", "passed"
    )
    assert results == [(name, count, False) for name, (count, _) in expected.items()]
    for name, (_, ids) in expected.items():
        assert collect_sorted(
            get_failing_rows(tables, "child", name, "code", suite), "id"
        ) == [(n,) for n in ids]

    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    assert (
        collect_sorted(run_suite(empty_tables, suite), "n_failures", "passed")
        == [(0, True)] * 4
    )


def test_detects_invalid_gold_layer(spark):
    unranked_df = gold.to_facts(
        measurements(spark, [make_reading(lane="")] * 3 + [make_reading(MONDAY + HOUR)])
    )
    invalid_df = unranked_df.withColumns(
        {
            "is_total": F.expr("lane IS NULL"),
            "file_name": F.expr(
                "IF(source_row_number < 4, 'intensiteit_snelheid_test.csv', 'b')"
            ),
        }
    )
    assert collect_sorted(
        rules.gold_rules(invalid_df, gold.daily_category(invalid_df)),
        "rule",
        "n_failures",
    ) == [
        ("no_test_file", 2),
        ("no_total_category", 1),
        ("total_flag", 1),
        ("unique", 1),
    ]
    assert [check.offenders(invalid_df).count() for check in rules.FACT_CHECKS] == [
        3,
        2,
        1,
    ]


def test_required_columns_are_configurable(spark):
    measurements_df = measurements(
        spark,
        [make_reading(site_id=""), make_reading(lane=""), make_reading(minutes=-1)],
    )
    violations_df = rules.required_and_period(measurements_df, required=["lane"])
    assert collect_sorted(violations_df, "rule", "source_row_number") == [
        ("lane_null", 3),
        ("period_order", 4),
    ]
