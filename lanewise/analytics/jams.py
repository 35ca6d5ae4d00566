"""Detect traffic jams that span multiple sites and trace them to their origin.

A site's congestion episode (the ``spell`` column) lasts while any of its lanes is congested.
Overlapping or adjacent episodes belong to the same jam if, at that hour, one site is the next
reporting site upstream of the other within ``reach_m``. A free-flowing site therefore ends a jam,
while a site without data is skipped. The origin is the earliest episode. Queues propagate
upstream, so ties go to the site farthest downstream. Site positions are resolved as of the
measurement date; episodes at a site with no known position form single-site jams.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lanewise.analytics.congestion import IS_CONGESTED, with_free_flow_speed
from lanewise.functions.clock import hours_between
from lanewise.functions.expressions import key_hash, named
from lanewise.functions.geo import NETWORK_BOUNDS, BoundingBox, distance_metres
from lanewise.models.sites import with_site_position_as_of, with_site_version_as_of
from lanewise.operators.graph import connected_components
from lanewise.operators.joins import KeyPrefilter
from lanewise.operators.lineage import checkpoint, materialize
from lanewise.operators.spatial import nearby_pairs, with_search_cells
from lanewise.operators.timeline import merge_contiguous_intervals

_PERIOD = ("period_start", "period_end")


class RoadLayout(ABC):
    """Interface for locating and ordering sites along their roads."""

    @abstractmethod
    def placed(self, df: DataFrame) -> DataFrame:
        """Add the as-of ``road`` and ``spot`` (sorts downstream first); both are null if the position is unknown."""

    @abstractmethod
    def metres(self, left: str, right: str) -> str:
        """Return SQL for the distance in metres between two ``spot`` structs."""

    @abstractmethod
    def next_upstream(self, site_states_df: DataFrame) -> DataFrame:
        """Pair each episode ``a`` with the concurrent episode ``b``, if any, at the next upstream site in range."""


@dataclass(frozen=True)
class RegisterRoadLayout(RoadLayout):
    """Layout that orders sites by location code (increasing downstream) and uses coordinates for distance."""

    register: DataFrame
    reach_m: float = 3_000
    area: BoundingBox = NETWORK_BOUNDS

    def placed(self, df: DataFrame) -> DataFrame:
        columns = ("road_number", "direction", "location_code", "latitude", "longitude")
        has_location = f"road_number IS NOT NULL AND location_code IS NOT NULL AND {self.area.holds()}"
        return with_site_version_as_of(df, self.register, *columns).selectExpr(
            *df.columns,
            f"IF({has_location}, struct(road_number, direction), NULL) AS road",
            f"IF({has_location}, struct(~location_code AS upstream, site_id, latitude, longitude), NULL) AS spot",
        )

    def metres(self, left: str, right: str) -> str:
        return distance_metres(left, right)

    def next_upstream(self, site_states_df: DataFrame) -> DataFrame:
        # The next location code may be far away, so precompute the pairs of locations in range once.
        locations_df = checkpoint(
            site_states_df.select(
                "road", "spot", "spot.latitude", "spot.longitude"
            ).distinct()
        )
        cells_df = with_search_cells(locations_df, self.reach_m, self.area, ["road"])
        pairs_df = nearby_pairs(cells_df, "spot", self.reach_m, ["road"]).selectExpr(
            "a.road", "a.spot", "b.spot AS other"
        )
        neighbour_states_df = site_states_df.selectExpr(
            "road", "moment", "spot AS other", "spell AS b"
        )
        return (
            site_states_df.filter("spell IS NOT NULL")
            .join(pairs_df, ["road", "spot"])
            .join(neighbour_states_df, ["road", "moment", "other"])
            .groupBy(*named(a="spell"), "moment")
            .agg(*named(b="min(struct(other, b)).b"))
        )


@dataclass(frozen=True)
class CarriagewayLayout(RoadLayout):
    """Layout that derives site order and distance from positions in metres along a carriageway."""

    positions: DataFrame
    reach_m: float = 3_000

    def placed(self, df: DataFrame) -> DataFrame:
        return with_site_position_as_of(df, self.positions).selectExpr(
            *df.columns,
            "IF(position_m IS NULL, NULL, struct(carriageway_id)) AS road",
            "IF(position_m IS NULL, NULL, struct(~position_m AS upstream, site_id)) AS spot",
        )

    def metres(self, left: str, right: str) -> str:
        return f"abs(double({left}.upstream) - {right}.upstream)"

    def next_upstream(self, site_states_df: DataFrame) -> DataFrame:
        next_site = (
            "lead(struct(spot, spell)) OVER (PARTITION BY moment, road ORDER BY spot)"
        )
        return (
            site_states_df.selectExpr("*", f"{next_site} AS next")
            .filter(f"{self.metres('spot', 'next.spot')} <= {self.reach_m}")
            .selectExpr("spell AS a", "next.spell AS b")
        )


def congestion_spread(hourly_df: DataFrame, layout: RoadLayout) -> DataFrame:
    """Return one row per jam with its origin site, road, and propagation distance and time."""
    # Partition by site and date so that shared hour boundaries are deduplicated before the next shuffle.
    site_hours_df = materialize(
        with_free_flow_speed(hourly_df)
        .repartition("site_id", "measure_date")
        .groupBy("site_id", "measure_date", *_PERIOD)
        .agg(*named(speed=f"min(IF({IS_CONGESTED}, speed, NULL))", n_hours="1L"))
    )
    episodes_df = checkpoint(
        _find_congestion_episodes(site_hours_df.filter("speed IS NOT NULL"), layout)
    )
    site_states_df = checkpoint(
        _moments(episodes_df, site_hours_df.filter("speed IS NULL"), layout)
    )
    origins_df = connected_components(layout.next_upstream(site_states_df)).toDF(
        "spell", "earliest"
    )
    episodes_with_origin_df = (
        episodes_df.join(origins_df, "spell", "left")
        .selectExpr("*", "coalesce(earliest, spell) AS origin")
        .selectExpr(
            "*",
            f"coalesce({layout.metres('origin.spot', 'spell.spot')}, 0) AS distance",
        )
    )
    jams_df = episodes_with_origin_df.groupBy("origin").agg(
        *named(
            jam_end="max(period_end)",
            n_sites="count(DISTINCT spell.site_id)",
            n_site_hours="sum(n_hours)",
            min_speed="min(speed)",
            spread_m="max(distance)",
            farthest="min(struct(-distance, spell)).spell",
        )
    )
    return jams_df.selectExpr(
        "origin.site_id AS origin_site_id",
        "origin.road.*",
        "origin.start AS jam_start",
        "jam_end",
        "n_sites",
        "n_site_hours",
        "min_speed",
        "spread_m",
        "farthest.site_id AS farthest_site_id",
        f"{hours_between('origin.start', 'farthest.start')} AS hours_to_farthest",
    )


def _find_congestion_episodes(congested_df: DataFrame, layout: RoadLayout) -> DataFrame:
    """Merge congested hours into episodes per site, keyed by a ``spell`` struct that sorts a jam's origin first."""
    episodes_df = merge_contiguous_intervals(
        congested_df, ["site_id"], *_PERIOD, folds={"n_hours": "sum", "speed": "min"}
    )
    return layout.placed(
        episodes_df.selectExpr("*", "date(period_start) AS measure_date")
    ).selectExpr(
        "struct(period_start AS start, spot, site_id, road) AS spell",
        "period_end",
        "n_hours",
        "speed",
    )


def _moments(
    episodes_df: DataFrame, free_flow_hours_df: DataFrame, layout: RoadLayout
) -> DataFrame:
    """Return each located site at the start and end of every measured hour, with its episode if any."""
    congested_df = episodes_df.selectExpr(
        "spell", "explode(sequence(0, int(n_hours))) AS elapsed"
    ).selectExpr(
        "spell.site_id", "spell.start + make_dt_interval(0, elapsed) AS moment", "spell"
    )
    free_flow_df = free_flow_hours_df.selectExpr(
        "site_id", "explode(array(period_start, period_end)) AS moment"
    )
    # Selecting an episode requires a sort, so prefilter to let the many rows outside any episode skip it.
    key_columns = ("site_id", "moment")
    episode_filter = KeyPrefilter(
        congested_df.selectExpr(key_hash(key_columns)), key_columns
    )
    site_states_df = (
        congested_df.unionByName(
            episode_filter.candidates(free_flow_df), allowMissingColumns=True
        )
        .groupBy(*key_columns)
        .agg(*named(spell="max(spell)"))
        .unionByName(
            episode_filter.others(free_flow_df).distinct(), allowMissingColumns=True
        )
        .selectExpr(*key_columns, "date(moment) AS measure_date", "spell")
    )
    return layout.placed(site_states_df).filter("road IS NOT NULL")
