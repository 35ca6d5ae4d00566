"""Classification of faulty hourly measurements, without using the supplier's error flags as features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.analytics.peers import PEER_WINDOW, with_peer_keys
from lanewise.functions.expressions import named
from lanewise.operators.lineage import checkpoint, checkpoint_with_metrics

IS_HOLDOUT = "day(measure_date) % 5 = 0"

# There are at most 61 x 61 x 21 feature combinations per label, regardless of input size.
_TRAINING_TASKS = 2


def _missing_minutes(minutes_col: str) -> str:
    return f"60 - least(greatest(coalesce(round({minutes_col}), 0), 0), 60)"


# Each feature has only a few dozen values, so training uses one weighted row per combination.
_FEATURES = {
    "flow_minutes_missing": _missing_minutes("flow_minutes"),
    "speed_minutes_missing": _missing_minutes("speed_minutes"),
    "flow_surprise": f"least(round(abs(log1p(flow) - avg(log1p(flow)) OVER ({PEER_WINDOW})), 1), 2)",
}


def data_error_classifier(
    hourly_totals: DataFrame, holdout_condition: str = IS_HOLDOUT
) -> DataFrame:
    """Score the holdout set with a logistic regression trained on the remaining rows' error flags.

    The features are the missing minutes and the deviation from the typical flow for that hour.
    """
    examples = checkpoint(
        with_peer_keys(hourly_totals.filter("flow IS NOT NULL")).select(
            "record_id",
            "site_id",
            "period_start",
            *named(
                label="flow_error <=> 1 OR speed_error <=> 1",
                is_held_out=holdout_condition,
            ),
            *named(**{name: f"double({sql})" for name, sql in _FEATURES.items()}),
        )
    )
    probability_expr = _fit_logistic_regression(examples.filter("NOT is_held_out"))
    return examples.filter("is_held_out").selectExpr(
        "record_id",
        "site_id",
        "period_start",
        "label",
        f"{probability_expr} AS error_probability",
    )


def _fit_logistic_regression(training_set: DataFrame) -> str:
    """Fit the model and return the error probability as a SQL expression over the features."""
    weighted_examples, metrics = checkpoint_with_metrics(
        training_set.groupBy("label", *_FEATURES).agg(*named(n="count(*)")),
        n_all="coalesce(sum(n), 0)",
        n_faulty="coalesce(sum(IF(label, n, 0)), 0)",
    )
    if metrics["n_faulty"] in (0, metrics["n_all"]):
        return f"{(metrics['n_faulty'] + 1) / (metrics['n_all'] + 2)!r}D"
    model = LogisticRegression(weightCol="n", regParam=1e-4, tol=1e-4).fit(
        weighted_examples.coalesce(_TRAINING_TASKS).select(
            array_to_vector(F.array(*_FEATURES)).alias("features"),
            F.expr("double(label) AS label"),
            "n",
        )
    )
    terms = (
        f"{weight!r}D * {name}"
        for weight, name in zip(model.coefficients.tolist(), _FEATURES)
    )
    return f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"
