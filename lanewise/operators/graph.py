"""Chain traversal and connected components for graphs of any size, in a logarithmic number of joins."""

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.operators.joins import lookup_join
from lanewise.operators.lineage import materialize_iteration

# Three pointer jumps over the same state quadruple the path length per iteration.
_JUMPS_PER_ITERATION = 3


def follow_links(links_df: DataFrame) -> DataFrame:
    """Follow ``link`` from each ``node`` to a terminal node, whose link is null.

    Nodes must be unique and every link must reference a node. Returns ``node``, the ``last``
    node of its path and ``n_steps``; both are null if the path enters a cycle.
    """
    paths_df = links_df.selectExpr(
        "node",
        "coalesce(link, node) AS last",
        "IF(link IS NULL, 0L, 1L) AS n_steps",
        "link IS NULL AS ended",
    )
    previous_open_count = None
    while True:
        paths_df, metrics = materialize_iteration(
            paths_df, n_open="count_if(NOT ended)"
        )
        # Distances to a terminal node are contiguous: if an iteration resolves no path, the rest are cyclic.
        if metrics["n_open"] in (0, previous_open_count):
            break
        previous_open_count = metrics["n_open"]
        paths_df = paths_df.filter("ended").unionByName(_jump_pointers(paths_df))
    return paths_df.selectExpr(
        "node", "IF(ended, last, NULL) AS last", "IF(ended, n_steps, NULL) AS n_steps"
    )


def _jump_pointers(paths_df: DataFrame) -> DataFrame:
    next_hop_df = paths_df.toDF("last", "further", "more_steps", "ends")
    active_df = paths_df.filter("NOT ended")
    for _ in range(_JUMPS_PER_ITERATION):
        active_df = active_df.join(next_hop_df, "last").selectExpr(
            "node",
            "further AS last",
            "n_steps + more_steps AS n_steps",
            "ends AS ended",
        )
    return active_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node reachable over the undirected edges ``a``-``b``.

    The smallest node of each ``component`` is omitted. Uses the alternating large-star and
    small-star algorithm of Kiveris et al. (2014); the neighbours of a high-degree node are
    aggregated to a minimum and never collected into a list.
    """
    links_df = edges_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    previous_metrics = None
    while True:
        links_df, metrics = materialize_iteration(
            links_df.distinct(), n="count(*)", digest="bit_xor(xxhash64(high, low))"
        )
        if metrics == previous_metrics or not metrics["n"]:
            return links_df.toDF("node", "component")
        previous_metrics = metrics
        links_df = _small_star(_large_star(links_df))


def _large_star(links_df: DataFrame) -> DataFrame:
    min_neighbour_df = (
        links_df.groupBy("high").agg(*named(root="min(low)")).toDF("low", "root")
    )
    joined_df = lookup_join(
        links_df, min_neighbour_df, "low", spread_by="high", how="left"
    )
    return joined_df.selectExpr("high", "coalesce(root, low) AS low")


def _small_star(links_df: DataFrame) -> DataFrame:
    min_neighbour_df = links_df.groupBy("high").agg(*named(root="min(low)"))
    joined_df = links_df.join(min_neighbour_df, "high")
    return joined_df.selectExpr("IF(low = root, high, low) AS high", "root AS low")
