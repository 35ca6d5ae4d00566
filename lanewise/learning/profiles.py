"""Clustering of series by their workday traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import is_workday
from lanewise.functions.expressions import named
from lanewise.functions.measures import flow_mean
from lanewise.models.fields import SERIES_KEY
from lanewise.operators.lineage import checkpoint, checkpoint_with_metrics

_HOURS = 24
_MAX_ATTEMPTS = 5


def build_workday_profiles(hourly_totals: DataFrame) -> DataFrame:
    """Return mean workday flow by hour, normalised to sum to 1, for each series covering all 24 hours."""
    return (
        hourly_totals.filter(f"flow_usable AND {is_workday('measure_date')}")
        .groupBy(*SERIES_KEY, "measure_hour")
        .agg(*named(mean=flow_mean()))
        .groupBy(*SERIES_KEY)
        .agg(*named(means="sort_array(collect_list(struct(measure_hour, mean))).mean"))
        .selectExpr("*", "aggregate(means, 0D, (total, mean) -> total + mean) AS total")
        .filter(f"size(means) = {_HOURS} AND total > 0")
        .selectExpr(*SERIES_KEY, "transform(means, mean -> mean / total) AS profile")
    )


def profile_clusters(
    hourly_totals: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the ``build_workday_profiles`` output with k-means and add each profile's centroid distance."""
    # Round so that profiles differing only by floating-point noise are deduplicated.
    rounded_profile = "transform(profile, share -> rint(share * 1e12) / 1e12) AS shape"
    profiles = checkpoint(
        build_workday_profiles(hourly_totals).selectExpr("*", rounded_profile)
    )
    distinct_profiles, metrics = checkpoint_with_metrics(
        profiles.groupBy("shape")
        .agg(*named(n="count(*)"))
        .sortWithinPartitions("shape"),
        n_shapes="count(*)",
    )
    if metrics["n_shapes"] <= n_clusters:
        assignments = distinct_profiles.selectExpr(
            "*", "row_number() OVER (ORDER BY shape) - 1 AS cluster"
        )
    else:
        assignments = _fit_k_means(distinct_profiles, n_clusters, seed)
    weighted_means = ", ".join(
        f"sum(n * shape[{hour}]) / sum(n)" for hour in range(_HOURS)
    )
    centroids = assignments.groupBy("cluster").agg(
        *named(centre=f"array({weighted_means})")
    )
    squared_diffs = "zip_with(shape, centre, (own, mean) -> pow(own - mean, 2))"
    # There is only one centroid per cluster, so they are safe to broadcast.
    distances = assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "shape",
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )
    return profiles.join(distances, "shape").drop("shape")


def _fit_k_means(distinct_profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Fit k-means to convergence and add ``cluster``, retrying with a new seed if a cluster is empty."""
    points = distinct_profiles.withColumn("features", array_to_vector("shape"))
    estimator = KMeans(
        k=n_clusters,
        weightCol="n",
        predictionCol="cluster",
        initSteps=3,
        maxIter=200,
        tol=1e-9,
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.transform(points).drop("features")
