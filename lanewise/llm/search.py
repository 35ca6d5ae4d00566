"""Exact top-k inner-product search over quantised vectors.

The corpus is hash-partitioned into shards and the queries into blocks. Each tile multiplies one
block by one shard and keeps the top ``k`` hits per query. The hit lists are merged by tree reduction,
so no task holds more than one tile, or more than ``fan_in`` lists per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.llm.arrays import list_array
from lanewise.llm.rows import deduplicate_by_id
from lanewise.llm.vectors import IS_FINITE, group_by_dimension, to_matrix

_QUERY_BATCH_SIZE = 128
_MAX_SCORE = 2**63 - 1
_SELF_MATCH_SCORE = -_MAX_SCORE - 1
_HIT_TYPE = pa.struct([("score", pa.int64()), ("vec_id", pa.int64())])
_HIT_LISTS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("node", pa.int64()), ("hits", pa.list_(_HIT_TYPE))]
)


@dataclass(frozen=True)
class TilingConfig:
    """Tile sizes and merge fan-in. These settings never affect the results."""

    shard_vectors: int = 8_192
    block_queries: int = 8_192
    fan_in: int = 32

    def __post_init__(self):
        if min(self.shard_vectors, self.block_queries) < 1 or self.fan_in < 2:
            raise ValueError(
                "Tiles cannot be empty, and a merge takes at least two lists."
            )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    scale: int = 256,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` corpus matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantised to ``floor(scale * x)``,
    and the score is the exact inner product of those integers, saturating at 64 bits. Ties go
    to the smaller id. Self-matches are excluded, and a query with fewer than ``k`` candidates returns them all.

    Null vectors, vectors with a null or non-finite component, and rows with a null id are dropped.
    Only vectors of the same dimension are compared. Both inputs are deduplicated by id.
    Other columns are ignored, and empty input produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _usable(queries)
    corpus = _usable(corpus)
    n_blocks = max(1, math.ceil(queries.count() / tiling.block_queries))
    n_shards = max(1, math.ceil(corpus.count() / tiling.shard_vectors))
    partition = "pmod(xxhash64(vec_id), {})".format
    replicate = "explode(sequence(0L, {} - 1))".format
    tiles = queries.selectExpr(
        "*",
        "true AS is_query",
        f"{partition(n_blocks)} AS block",
        f"{replicate(n_shards)} AS shard",
    ).unionByName(
        corpus.selectExpr(
            "*",
            "false AS is_query",
            f"{replicate(n_blocks)} AS block",
            f"{partition(n_shards)} AS shard",
        )
    )

    def search(tile: pa.Table) -> pa.Table:
        batches = [
            batch
            for rows in group_by_dimension(tile.sort_by("vec_id"))
            for batch in _search_tile(rows, k, scale)
        ]
        return pa.Table.from_batches(batches, _HIT_LISTS_SCHEMA)

    hit_lists = tiles.groupBy("block", "shard").applyInArrow(
        search,
        "query_id long, node long, hits array<struct<score: long, vec_id: long>>",
    )
    merged = _tree_merge(hit_lists, n_shards, k, tiling.fan_in)
    return (
        merged.selectExpr("query_id", "posexplode(hits) AS (place, hit)")
        .filter("hit.vec_id <> query_id")
        .selectExpr("query_id", "place + 1 AS rank", "hit.vec_id", "hit.score")
    )


def _usable(df: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        df.selectExpr("CAST(vec_id AS long)", "embedding"), "vec_id", "embedding"
    ).filter(IS_FINITE)


def _tree_merge(hit_lists: DataFrame, n_nodes: int, k: int, fan_in: int) -> DataFrame:
    # Bitwise NOT reverses the sort order of the scores and cannot overflow.
    invert_scores = (
        "transform({}, hit -> struct(~hit.score AS score, hit.vec_id AS vec_id))".format
    )
    top_hits_expr = invert_scores(
        f"slice(sort_array({invert_scores('flatten(collect_list(hits))')}), 1, {k})"
    )
    while n_nodes > 1:
        hit_lists = hit_lists.groupBy(
            "query_id", F.expr(f"node DIV {fan_in} AS node")
        ).agg(*named(hits=top_hits_expr))
        n_nodes = math.ceil(n_nodes / fan_in)
    return hit_lists


def _search_tile(tile: pa.RecordBatch, k: int, scale: int) -> list[pa.RecordBatch]:
    queries = tile.filter(tile["is_query"])
    shard = tile.filter(pc.invert(tile["is_query"]))
    if not shard.num_rows:
        return []
    shard_ids = shard["vec_id"].to_numpy()
    shard_vectors = _quantise(shard, scale)
    k = min(k, shard.num_rows)
    results = []
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        scores = _inner_products(_quantise(batch, scale), shard_vectors)
        scores[batch["vec_id"].to_numpy()[:, None] == shard_ids] = _SELF_MATCH_SCORE
        top_indices = _top_k_columns(scores, k)
        hits = [
            np.take_along_axis(scores, top_indices, axis=1).ravel(),
            shard_ids[top_indices].ravel(),
        ]
        hit_lists = list_array(
            k * np.arange(batch.num_rows + 1),
            pa.StructArray.from_arrays(hits, type=_HIT_TYPE),
        )
        results.append(
            pa.record_batch(
                [batch["vec_id"], batch["shard"], hit_lists], schema=_HIT_LISTS_SCHEMA
            )
        )
    return results


def _quantise(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    # Clip the components so that their products cannot overflow a double.
    return np.floor(scale * np.clip(to_matrix(batch["embedding"]), -1e100, 1e100))


def _inner_products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles where partial sums stay below 2**53 and Python ints otherwise."""
    products = queries @ shard.T
    norms = [np.linalg.norm(vectors, axis=1) for vectors in (queries, shard)]
    if norms[0].max() * norms[1].max() < 2**52:
        return products.astype(np.int64)
    inexact = np.outer(*norms) >= 2**52
    products[inexact] = 0
    scores = products.astype(np.int64)
    for row, column in np.argwhere(inexact):
        exact = sum(int(x) * int(y) for x, y in zip(queries[row], shard[column]))
        scores[row, column] = max(-_MAX_SCORE, min(exact, _MAX_SCORE))
    return scores


def _top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices, highest first and ties leftmost. Sorts only scores >= the k-th."""
    rows, columns = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    order = np.lexsort((~scores[rows, columns], rows))
    return columns[order][
        np.searchsorted(rows, np.arange(len(scores)))[:, None] + np.arange(k)
    ]
