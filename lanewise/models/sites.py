"""Site register models: version history, successor chains and co-located sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.functions.geo import NETWORK_BOUNDS, BoundingBox
from lanewise.operators.graph import follow_links
from lanewise.operators.lineage import checkpoint
from lanewise.operators.ranking import latest
from lanewise.operators.sequence import min_before, with_window_columns
from lanewise.operators.spatial import cluster_points


def deduplicate_versions(register_df: DataFrame) -> DataFrame:
    """Keep one row per site version, since exports redeliver the same versions."""
    return register_df.dropDuplicates(["site_id", "site_version"])


def current_sites(register_df: DataFrame) -> DataFrame:
    """Return the highest version of each site."""
    return latest(register_df, ["site_id"], ["site_version"])


def site_dimension(register_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 site dimension, one row per version. ``valid_to`` is exclusive.

    A version ends as soon as any higher one begins, so validity intervals never overlap.
    """
    versions_df = deduplicate_versions(register_df).withColumn(
        "valid_from", F.expr("coalesce(valid_from, DATE '1970-01-01')")
    )
    intervals_df = with_window_columns(
        versions_df,
        ["site_id"],
        [F.desc("site_version")],
        valid_to=min_before("valid_from"),
    )
    return intervals_df.selectExpr(
        "site_id",
        "site_version",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "valid_to IS NULL OR valid_to > valid_from AS ever_valid",
        "site_name",
        "road_number",
        "direction",
        "location_code",
        "lane_count",
        "latitude",
        "longitude",
    )


def with_site_version_as_of(
    site_days_df: DataFrame, register_df: DataFrame, *columns: str
) -> DataFrame:
    """Add register columns to daily or hourly site rows, as of each row's ``measure_date``.

    This as-of join unions the versions with the rows and forward-fills them. A site's window
    therefore grows only with the date range, and no range join of days to versions is needed.
    """
    changes_df = register_df.groupBy(
        "site_id", F.col("valid_from").alias("measure_date")
    ).agg(*named(_version=f"max(struct(site_version, {', '.join(columns)}))"))
    effective_version_expr = (
        "max(_version) OVER (PARTITION BY site_id ORDER BY measure_date NULLS FIRST)"
    )
    return (
        site_days_df.unionByName(changes_df, allowMissingColumns=True)
        .selectExpr("*", f"{effective_version_expr} AS _valid")
        .filter("_version IS NULL")
        .selectExpr(*site_days_df.columns, *(f"_valid.{column}" for column in columns))
    )


def with_site_position_as_of(
    site_days_df: DataFrame, positions_df: DataFrame
) -> DataFrame:
    """Add a site's ``carriageway_id`` and ``position_m`` as of each row's date; both are null if either is."""
    versions_df = positions_df.selectExpr(
        "site_id",
        "position_version AS site_version",
        "valid_from",
        "IF(position_m IS NULL, NULL, carriageway_id) AS carriageway_id",
        "IF(carriageway_id IS NULL, NULL, position_m) AS position_m",
    )
    return with_site_version_as_of(
        site_days_df, versions_df, "carriageway_id", "position_m"
    )


def site_succession(register_df: DataFrame) -> DataFrame:
    """Resolve each site's successor chain to the last registered site.

    The ``outcome`` is ``resolved``, ``dangling`` if that site references an unknown successor,
    or ``loop`` if the chain enters a cycle.
    """
    sites_df = current_sites(register_df).select("site_id", "successor_id")
    registered_ids_df = register_df.selectExpr("site_id AS link").distinct()
    links_df = checkpoint(
        sites_df.join(registered_ids_df, F.expr("successor_id = link"), "left")
    )
    terminal_sites_df = links_df.filter("link IS NULL").selectExpr(
        "site_id AS last", "IF(successor_id IS NULL, 'resolved', 'dangling') AS outcome"
    )
    paths_df = follow_links(links_df.selectExpr("site_id AS node", "link"))
    return paths_df.join(terminal_sites_df, "last", "left").selectExpr(
        "node AS site_id",
        "coalesce(outcome, 'loop') AS outcome",
        "last AS final_site_id",
        "n_steps",
    )


def colocated_site_groups(
    register_df: DataFrame, radius_m: float = 100, bounds: BoundingBox = NETWORK_BOUNDS
) -> DataFrame:
    """Cluster sites transitively connected within ``radius_m``, to avoid double-counting traffic."""
    sites_df = (
        current_sites(register_df)
        .filter(bounds.holds())
        .select("site_id", "latitude", "longitude")
    )
    clustered_df = checkpoint(
        cluster_points(sites_df, radius_m, bounds).select("site_id", "place")
    )
    groups_df = clustered_df.groupBy("place").agg(
        *named(group_id="min(site_id)", group_size="count(*)")
    )
    return clustered_df.join(groups_df, "place").drop("place")
