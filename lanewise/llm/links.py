"""Blocked pairwise comparison within and across groups, without materializing candidate pairs.

Each group is split into blocks of bounded size, and a tile is a pair of blocks. Each pair of members
is compared in at most one tile, which emits one row per linked member with its link count and the
minimum id of its connected component in that tile. A group's core members are already known to be
linked and are not compared with each other, so a cluster of near-duplicates has linear cost.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.llm.arrays import iter_sorted_groups
from lanewise.operators.joins import lookup_join
from lanewise.operators.lineage import materialize

# SQL predicate that skips comparisons between core members of the same group.
NEEDS_COMPARISON = "NOT (part.in_core AND part = home.part)"

Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def find_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each id's connected component, given edges as ``left`` and ``right`` indices."""
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


class Blocks:
    """Group members, hash-partitioned into blocks of bounded size.

    ``members`` has the columns ``id``, ``group``, ``in_core``, ``copies`` (the number of records it
    represents) and ``load`` (the fraction of a block it occupies). A group's core and non-core members
    each form a ``part``. ``homes`` maps each ``id`` to its ``home``: its assigned part and block number.
    """

    def __init__(self, members: DataFrame):
        members = materialize(
            members.selectExpr("id", "struct(group, in_core) AS part", "copies", "load")
        )
        agg_exprs = named(
            n_blocks="bigint(ceil(sum(CAST(load AS decimal(10, 9)))))",
            size="sum(copies)",
            root="min(id)",
        )
        self._parts = materialize(members.groupBy("part").agg(*agg_exprs))
        self._placed = lookup_join(members, self._parts, "part", spread_by="id")
        self.homes = self._placed.selectExpr(
            "id", "struct(part, pmod(xxhash64(id), n_blocks) AS block) AS home"
        )

    def own_group(self) -> DataFrame:
        """Return each member's candidate blocks within its own group."""
        assignments = self.homes.select("*", "home.part.group")
        parts = self._parts.select("*", "part.group")
        return (
            lookup_join(assignments, parts, "group", spread_by="id")
            .filter(NEEDS_COMPARISON)
            .selectExpr("id", "part", "explode(sequence(0, n_blocks - 1)) AS block")
        )

    def link(
        self, candidate_blocks: DataFrame, payloads: DataFrame, compare: Comparison
    ) -> DataFrame:
        """Return rows of ``id``, a connected ``root`` and a partial ``n_links`` count to be summed per id.

        ``candidate_blocks`` has exactly one row for each ``part`` and ``block`` where an ``id`` may match.
        Two members are compared if each lists the other's assigned block. ``compare`` receives two
        blocks with the columns of ``payloads`` and returns a boolean matrix of the linked pairs.
        """

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in iter_sorted_groups(batches, "tile"):
                left = tile.filter(tile["is_left"])
                right = tile.filter(tile["is_right"])
                if left.num_rows and right.num_rows:
                    yield _summarise_tile(tile, compare(left, right))

        tiles = (
            candidate_blocks.selectExpr("id", "struct(part, block) AS away")
            .join(self.homes, "id")
            .join(payloads, "id")
            .selectExpr(
                "CAST(array(least(home, away), greatest(home, away)) AS string) AS tile",
                "home <= away AS is_left",
                "home >= away AS is_right",
                *payloads.columns,
            )
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        core_links = self._placed.filter("part.in_core").selectExpr(
            "id", "root", "size - copies AS n_links"
        )
        return tiles.mapInArrow(
            compare_tiles, "id long, root long, n_links long"
        ).unionByName(core_links)


def _summarise_tile(tile: pa.RecordBatch, match_matrix: np.ndarray) -> pa.RecordBatch:
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    is_left, is_right = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("is_left", "is_right")
    )
    rows, columns = np.nonzero(
        np.triu(match_matrix, 1) if is_left[0] and is_right[0] else match_matrix
    )
    left = np.flatnonzero(is_left)[rows]
    right = np.flatnonzero(is_right)[columns]
    n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    summary = {
        "id": ids,
        "root": find_component_roots(ids, left, right),
        "n_links": n_links.astype(np.int64),
    }
    return pa.record_batch(
        {name: values[n_links > 0] for name, values in summary.items()}
    )
