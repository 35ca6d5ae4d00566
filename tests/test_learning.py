"""ML models: holdout accuracy, data leakage checks, and exact fits compared with NumPy."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanewise.learning import (
    curves,
    errors,
    forecast,
    imputation,
    index,
    profiles,
    queries,
)
from lanewise.models import gold
from lanewise.models.fields import SERIES_KEY
from lanewise.models.layers import Layers
from lanewise.operators.joins import join_null_safe
from lanewise.operators.lineage import checkpoint
from tests.builders import HOUR, MONDAY, make_total_hours, make_reading, collect_sorted
from tests.comparison import assert_same_rows

SERIES_KEY_COLUMNS = list(SERIES_KEY)


def to_pandas(df) -> pd.DataFrame:
    double_casts = {
        name: F.col(name).cast("double")
        for name, dtype in df.dtypes
        if "decimal" in dtype
    }
    pdf = df.withColumns(double_casts).toArrow().to_pandas()
    return pdf.fillna({name: "(null)" for name in SERIES_KEY_COLUMNS if name in pdf})


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


@pytest.fixture(scope="module")
def sample_hours(spark, sample_dir):
    return checkpoint(Layers(spark, sample_dir).total_hours())


@pytest.fixture(scope="module")
def awkward_hours(spark, awkward_dir):
    return checkpoint(Layers(spark, awkward_dir).total_hours())


@pytest.fixture(params=["sample_hours", "awkward_hours"])
def any_hours(request):
    return request.getfixturevalue(request.param)


def test_forecast_beats_hourly_mean_baseline(spark, sample_dir, sample_hours):
    usable = to_pandas(sample_hours.where("flow_usable"))
    is_test = (
        usable.groupby(SERIES_KEY_COLUMNS).period_start.transform("max")
        - usable.period_start
        < 48 * HOUR
    )
    usable["known"] = usable.flow.mask(is_test)
    usable["baseline"] = usable.groupby(
        [*SERIES_KEY_COLUMNS, "measure_hour"]
    ).known.transform("mean")
    holdout = usable[
        is_test & (usable.groupby(SERIES_KEY_COLUMNS).known.transform("count") >= 168)
    ]

    predictions = to_pandas(queries.flow_forecast(spark, sample_dir))
    joined = predictions.merge(
        holdout, on=[*SERIES_KEY_COLUMNS, "period_start"], validate="1:1"
    )
    assert len(predictions) == len(holdout) == len(joined) >= 500
    assert joined.actual_flow.equals(joined.flow) and (joined.predicted_flow >= 0).all()
    assert (joined.predicted_flow - joined.flow).abs().sum() <= 0.5 * (
        joined.baseline - joined.flow
    ).abs().sum()


def test_forecast_does_not_leak_holdout_flows(awkward_hours):
    expected_df = checkpoint(forecast.flow_forecast(awkward_hours).drop("actual_flow"))
    perturbed_df = join_null_safe(
        awkward_hours, expected_df, [*SERIES_KEY_COLUMNS, "period_start"], "left"
    ).withColumn("flow", F.expr("IF(predicted_flow IS NULL, flow, 12345)"))
    assert expected_df.where("predicted_flow >= 0").count() == expected_df.count() > 0
    assert_same_rows(
        forecast.flow_forecast(perturbed_df).drop("actual_flow"), expected_df
    )


def test_speed_imputation_beats_series_mean_baseline(spark, sample_dir, sample_hours):
    usable = to_pandas(sample_hours.where("flow_usable"))
    should_impute = ~usable.speed_usable | usable.record_id.str.startswith(("0", "1"))
    training = (
        usable.assign(known=usable.speed.mask(should_impute))
        .groupby(SERIES_KEY_COLUMNS)
        .known
    )
    usable["baseline"] = training.transform("mean")
    expected = usable[should_impute & (training.transform("count") >= 48)]

    imputed = to_pandas(queries.speed_imputation(spark, sample_dir))
    joined = imputed.merge(
        expected, on=[*SERIES_KEY_COLUMNS, "period_start"], validate="1:1"
    )
    assert len(imputed) == len(expected) == len(joined)
    assert (joined.role == "test").equals(joined.speed_usable) and (
        joined.estimated_speed >= 0
    ).all()
    sum_squared_errors = (
        joined[["estimated_speed", "baseline"]]
        .sub(joined.actual_speed, axis=0)
        .pow(2)
        .sum()
    )
    assert sum_squared_errors.estimated_speed <= 0.7 * sum_squared_errors.baseline


def test_imputation_does_not_leak_target_speeds(awkward_hours):
    is_training = f"speed_usable AND NOT {imputation.HELD_OUT}"
    perturbed_df = awkward_hours.withColumn(
        "speed", F.expr(f"IF({is_training}, speed, 1)")
    )
    expected_df = checkpoint(
        imputation.speed_imputation(awkward_hours).drop("actual_speed")
    )
    assert (
        expected_df.where("estimated_speed BETWEEN 0 AND 200").count()
        == expected_df.count()
        > 0
    )
    assert_same_rows(
        imputation.speed_imputation(perturbed_df).drop("actual_speed"), expected_df
    )


def test_classifier_auc_is_at_least_missing_minutes_baseline(
    spark, sample_dir, sample_hours
):
    scored = to_pandas(queries.data_error_classifier(spark, sample_dir))
    holdout_days_df = sample_hours.where("day(measure_date) IN (5, 10, 15, 20, 25, 30)")
    holdout = to_pandas(holdout_days_df.where("flow IS NOT NULL"))
    joined = scored.merge(holdout, on="record_id", validate="1:1")
    assert len(scored) == len(holdout) == len(joined)
    assert joined.label.equals((joined.flow_error == 1) | (joined.speed_error == 1))
    baseline_auc = compute_roc_auc(joined.label, -joined.flow_minutes.fillna(0))
    assert compute_roc_auc(joined.label, joined.error_probability) >= baseline_auc
    assert joined.error_probability.mean() == pytest.approx(
        joined.label.mean(), abs=0.02
    )


def test_classifier_does_not_leak_holdout_labels(awkward_hours):
    flags = {
        name: F.expr(f"IF({errors.IS_HOLDOUT}, 1, {name})")
        for name in ("flow_error", "speed_error")
    }
    expected_df = errors.data_error_classifier(awkward_hours).drop("label")
    assert (
        expected_df.where("error_probability BETWEEN 0 AND 1").count()
        == expected_df.count()
        > 0
    )
    assert_same_rows(
        errors.data_error_classifier(awkward_hours.withColumns(flags)).drop("label"),
        expected_df,
    )


def test_classifier_handles_empty_training_set(spark):
    scored_df = errors.data_error_classifier(
        make_total_hours(spark, [make_reading(datetime(2025, 1, 5))])
    )
    assert collect_sorted(scored_df, "label", "error_probability") == [(False, 0.5)]


def test_speed_curves_are_least_squares_fits(any_hours):
    fitted = to_pandas(curves.speed_flow_curve(any_hours)).set_index(SERIES_KEY_COLUMNS)
    expected = {}
    for series_key, group in to_pandas(
        any_hours.where("flow_usable AND speed_usable")
    ).groupby(SERIES_KEY_COLUMNS):
        if len(group) >= 48 and group.flow.nunique() >= 10:
            # A basis centred on the median and maximum stays well-conditioned even with an extreme flow outlier.
            flows = np.array(
                [group.flow.min(), group.flow.mean(), group.flow.max(), *group.flow]
            )
            centred = flows - group.flow.median()
            basis = np.column_stack(
                [np.ones_like(flows), centred, centred * (flows - flows.max())]
            )
            basis /= np.abs(basis[3:]).max(axis=0)
            curve = basis @ np.linalg.lstsq(basis[3:], group.speed)[0]
            rmse = np.sqrt(np.mean((curve[3:] - group.speed) ** 2))
            expected[series_key] = [len(group), group.flow.max(), *curve[:3], rmse]
    assert set(fitted.index) == set(expected) != set()
    for series_key, values in expected.items():
        assert list(fitted.loc[series_key]) == pytest.approx(values, rel=1e-6)


def test_traffic_index_matches_twenty_alternating_fit_iterations(any_hours):
    daily_df = checkpoint(gold.daily_total(any_hours))
    observations = to_pandas(
        daily_df.where("n_flow_hours >= 20 AND flow_mean > 0")
    ).assign(factor=1.0)
    for _ in range(20):
        for fitted_col, fixed_col, keys in (
            ("level", "factor", SERIES_KEY_COLUMNS),
            ("factor", "level", "measure_date"),
        ):
            sums = observations.groupby(keys)[["flow_mean", fixed_col]].transform("sum")
            observations[fitted_col] = sums.flow_mean / sums[fixed_col]
    expected = observations.groupby("measure_date").factor.agg(["size", "first"])

    dates, counts, values = zip(*collect_sorted(index.traffic_index(daily_df)))
    assert (list(dates), list(counts)) == (list(expected.index), list(expected["size"]))
    assert values == pytest.approx(
        list(100 * expected["first"] / expected["first"].mean()), rel=1e-9
    )


def test_profiles_are_assigned_to_nearest_centroid(any_hours):
    workdays = to_pandas(
        any_hours.where("flow_usable AND dayofweek(measure_date) BETWEEN 2 AND 6")
    )
    means = workdays.pivot_table("flow", SERIES_KEY_COLUMNS, "measure_hour").dropna()

    actual = to_pandas(profiles.profile_clusters(any_hours)).set_index(
        SERIES_KEY_COLUMNS
    )
    assert set(actual.index) == set(means.index)
    profile_vectors = np.stack(actual.profile)
    assert profile_vectors == pytest.approx(
        means.div(means.sum(axis=1), axis=0).loc[actual.index].to_numpy()
    )
    assert set(actual.cluster) == set(range(5))
    centroids = np.stack(
        [
            profile_vectors[actual.cluster == cluster].mean(axis=0)
            for cluster in range(5)
        ]
    )
    distances = np.linalg.norm(profile_vectors[:, None] - centroids[None], axis=2)
    assert list(distances.argmin(axis=1)) == list(actual.cluster)
    assert list(actual.distance) == pytest.approx(list(distances.min(axis=1)), abs=1e-9)


def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark):
    flows = {
        "rising": range(24),
        "tripled": range(0, 72, 3),
        "flat": [7] * 24,
        "dead": [0] * 24,
        "part": [1],
    }
    payloads = [
        make_reading(MONDAY + hour * HOUR, site_id=site_id, flow_raw=flow / 10)
        for site_id, hourly_flows in flows.items()
        for hour, flow in enumerate(hourly_flows)
    ]
    actual_df = profiles.profile_clusters(make_total_hours(spark, payloads))
    assert collect_sorted(actual_df, "site_id", "cluster") == [
        ("flat", 1),
        ("rising", 0),
        ("tripled", 0),
    ]
