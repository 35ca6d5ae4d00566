"""Sketch estimates must be within tolerance of the exact values."""

import numpy as np
import pytest

from lanewise.metrics import queries


@pytest.fixture(params=["sample", "awkward"])
def dataset(request):
    return [
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("dir", "sql")
    ]


def test_speed_quantiles_are_within_rank_error_tolerance(spark, dataset):
    data_dir, reference_sql = dataset
    exact = reference_sql.query("""
        SELECT vehicle_category, month_start, list(speed::VARCHAR::DOUBLE) AS speeds
        FROM weighed_facts
        WHERE is_full_hour AND speed_usable AND vehicle_category IS NOT NULL
        GROUP BY vehicle_category, ROLLUP (month_start)
    """)
    speeds_by_group = {
        (row["vehicle_category"], row["month_start"]): row["speeds"]
        for row in exact.to_pylist()
    }
    for row in queries.approx_speed_quantiles(spark, data_dir).collect():
        speeds = np.array(speeds_by_group.pop((row.vehicle_category, row.month_start)))
        assert row.n_hours == len(speeds)
        assert speeds.min() <= row.p15 <= row.p50 <= row.p85 <= speeds.max()
        for quantile, estimate in ((0.15, row.p15), (0.5, row.p50), (0.85, row.p85)):
            assert (
                (speeds < estimate).mean() - 0.02
                <= quantile
                <= (speeds <= estimate).mean() + 0.02
            )
    assert not speeds_by_group


def test_distinct_counts_are_within_five_percent(spark, dataset):
    data_dir, reference_sql = dataset
    exact = reference_sql.query("""
        SELECT level, period, count(*) AS n_records, count(DISTINCT site_id) AS n_sites,
            count(DISTINCT (site_id, site_index, period_start, period_end, lane, vehicle_category)) AS n_keys
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS level,
                unnest([measure_date, date_trunc('month', measure_date)::DATE, NULL]) AS period
            FROM silver_measurements WHERE measure_date IS NOT NULL
        )
        GROUP BY ALL
    """)
    counts_by_group = {(row["level"], row["period"]): row for row in exact.to_pylist()}
    for row in queries.approx_distinct_measurements(spark, data_dir).collect():
        expected = counts_by_group.pop((row.level, row.period))
        assert row.n_records == expected["n_records"]
        assert row.approx_keys == pytest.approx(expected["n_keys"], rel=0.05, abs=2)
        assert row.approx_sites == pytest.approx(expected["n_sites"], rel=0.05, abs=2)
    assert not counts_by_group
