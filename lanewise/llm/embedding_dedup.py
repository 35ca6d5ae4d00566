"""Near-duplicate embedding detection using random-projection LSH and sorted-neighbourhood search.

Each pass hashes every vector to the sign bits of random projections, sorts by hash code, and
compares each vector with a bounded window of its successors. Verified pairs from all passes are
merged into connected components. A window covers only part of a large component, so the links
within each component are then counted exactly by tiled all-pairs comparison.

Vectors with the same hash prefix form a bucket, and enough passes run for a pair at the threshold
to share a bucket with the target recall. Buckets larger than a window are also compared in tiles,
so recall holds regardless of vector density. The prefix length is chosen from sampled bucket sizes.

The passes shuffle int8-quantised sketches. Each stores its quantisation error, so the triangle
inequality resolves nearly every pair. Full vectors are joined in only for the ambiguous pairs.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.llm.arrays import list_array
from lanewise.llm.links import Blocks, find_component_roots
from lanewise.llm.rows import deduplicate_by_id
from lanewise.llm.vectors import IS_FINITE, group_by_dimension, to_matrix
from lanewise.operators.graph import connected_components
from lanewise.operators.joins import lookup_join
from lanewise.operators.lineage import materialize
from lanewise.operators.sequence import with_global_row_number

CODE_BITS = 63

_WINDOWS_PER_SEGMENT = 8
_TRIAL_PASSES = 4
_TRIAL_VECTORS_PER_WINDOW = 16
# Tiles shuffle full vectors at four bytes per dimension, versus one byte for sketches.
_SKETCHES_PER_VECTOR = 4
# Well above the floating-point error in a distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-6
_CODES_SCHEMA = "id long, pass int, length int, code long"
_SCREENED_SCHEMA = "id long, segment long, position long, root long, in_doubt boolean"


@dataclass(frozen=True)
class ProjectionConfig:
    """Configuration for random-projection LSH.

    Vectors match when their cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall``. Each pass shuffles a sketch of every vector, so
    ``passes_at_once`` limits how many passes run concurrently.
    """

    threshold: float = 0.95
    recall: float = 0.999
    window: int = 512
    passes_at_once: int = 6
    block_vectors: int = 1_024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "Threshold and recall lie between 0 and 1, and a window is not empty."
            )

    def passes(self, prefix_bits: int) -> int:
        """Return the number of passes needed to reach the target recall with this hash prefix length."""
        collision_probability = (1 - math.acos(self.threshold) / math.pi) ** prefix_bits
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_probability))


def find_near_duplicate_vectors(
    embeddings: DataFrame, projection: ProjectionConfig = ProjectionConfig()
) -> DataFrame:
    """Group near-duplicate vectors into connected components, returning one row per vector.

    The output has ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept``.

    Cosine similarity uses double precision, and pairs below the threshold never match. Null, empty
    and zero vectors match nothing, nor do vectors with a null or non-finite element. Vectors of
    different dimensions do not match; identical vectors do. Rows with a null ``vec_id`` are dropped
    and the rest are deduplicated by it. Other columns are ignored, and empty input gives empty output.
    """
    deduplicated = deduplicate_by_id(
        embeddings.selectExpr("CAST(vec_id AS long) AS id", "embedding"),
        "id",
        "embedding",
    )
    vectors = deduplicated.filter(f"{IS_FINITE} AND exists(embedding, x -> x <> 0)")
    sketches = materialize(
        vectors.mapInArrow(
            _compute_sketches, "id long, embedding array<tinyint>, error double"
        )
    )
    roots = _find_components(vectors, sketches, projection).toDF("id", "group")
    members = materialize(
        roots.union(roots.select("group", "group").distinct()).join(vectors, "id")
    )
    link_counts = _count_links(
        members.withColumn("copies", F.lit(1).cast("long")), projection
    )
    return (
        deduplicated.select("id")
        .join(roots, "id", "left")
        .join(link_counts, "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0L) AS n_links",
            "coalesce(group, id) AS component_id",
            "group IS NULL AS kept",
        )
    )


def _find_components(
    vectors: DataFrame, sketches: DataFrame, projection: ProjectionConfig
) -> DataFrame:
    """Build connected components from window edges, then add the edges missed in oversized buckets."""
    prefix_bits = _choose_bucket_bits(sketches, projection)
    passes = range(_TRIAL_PASSES, _TRIAL_PASSES + projection.passes(prefix_bits))
    code_dfs = [
        materialize(
            vectors.mapInArrow(
                partial(_compute_lsh_codes, projection, pass_batch), _CODES_SCHEMA
            )
        )
        for pass_batch in batched(passes, projection.passes_at_once)
    ]
    edges = reduce(
        DataFrame.union,
        (
            materialize(_find_window_edges(vectors, sketches, projection, df))
            for df in code_dfs
        ),
    )
    roots = connected_components(edges)
    bucket_dfs = (
        materialize(_find_oversized_buckets(df, roots, projection, prefix_bits))
        for df in code_dfs
    )
    tile_edge_dfs = (
        materialize(_find_tile_edges(vectors, df, projection))
        for df in bucket_dfs
        if not df.isEmpty()
    )
    missed_edge_dfs = [df for df in tile_edge_dfs if not df.isEmpty()]
    return (
        connected_components(reduce(DataFrame.union, [*missed_edge_dfs, roots]))
        if missed_edge_dfs
        else roots
    )


def _choose_bucket_bits(sketches: DataFrame, projection: ProjectionConfig) -> int:
    """Choose the hash prefix length that minimises shuffle volume.

    Longer prefixes need more passes but fewer tiles. Bucket sizes are estimated from trial passes
    over a sample, counting duplicates once because tiles skip them. The estimate affects only
    performance: recall holds for any prefix length.
    """
    n_vectors = sketches.count()
    min_bits = math.ceil(math.log2(max(n_vectors / projection.window, 2)))
    sample_step = max(projection.window // _TRIAL_VECTORS_PER_WINDOW, 1)
    tile_rows_by_bits = dict(
        sketches.filter(f"pmod(xxhash64(id), {sample_step}) = 0")
        .mapInArrow(
            partial(_compute_lsh_codes, projection, range(_TRIAL_PASSES)), _CODES_SCHEMA
        )
        .select("pass", "length", "code")
        .distinct()
        .selectExpr("*", f"explode(sequence({min_bits}, {CODE_BITS})) AS bits")
        .groupBy("bits", F.expr(_bucket_key("bits")))
        .agg(*named(size=f"double(count(*)) * {sample_step}"))
        .filter(f"size > {projection.window}")
        .groupBy("bits")
        .agg(
            *named(
                n=f"sum(size * ceil(size / {projection.block_vectors})) / {_TRIAL_PASSES}"
            )
        )
        .collect()
    )
    return min(
        range(min_bits, CODE_BITS + 1),
        key=lambda bits: projection.passes(bits)
        * (n_vectors + _SKETCHES_PER_VECTOR * tile_rows_by_bits.get(bits, 0)),
    )


def _bucket_key(prefix_bits: int | str) -> str:
    return (
        f"struct(pass, length, shiftright(code, {CODE_BITS} - {prefix_bits}) AS prefix)"
    )


def _find_oversized_buckets(
    codes: DataFrame, roots: DataFrame, projection: ProjectionConfig, prefix_bits: int
) -> DataFrame:
    """Return the members of buckets that exceed the window size and contain multiple components.

    ``group`` is the bucket key, and a vector gets a surrogate ``id`` in each bucket. A bucket's
    largest ``component`` is flagged ``in_core``, since comparing it with itself cannot merge components.
    """
    bucketed = codes.selectExpr("id AS vec_id", f"{_bucket_key(prefix_bits)} AS group")
    oversized_keys = (
        bucketed.groupBy("group")
        .count()
        .filter(f"count > {projection.window}")
        .select("group")
    )
    members = (
        lookup_join(bucketed, materialize(oversized_keys), "group", spread_by="vec_id")
        .join(roots.toDF("vec_id", "root"), "vec_id", "left")
        .selectExpr("vec_id", "group", "coalesce(root, vec_id) AS component")
    )
    largest_components = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            *named(
                core="max(struct(count, component)).component", n_components="count(*)"
            )
        )
        .filter("n_components > 1")
    )
    return lookup_join(
        members, materialize(largest_components), "group", spread_by="vec_id"
    ).selectExpr(
        "monotonically_increasing_id() AS id",
        "vec_id",
        "group",
        "component",
        "component = core AS in_core",
    )


def _find_tile_edges(
    vectors: DataFrame, members: DataFrame, projection: ProjectionConfig
) -> DataFrame:
    """Return edges between components that have matching vectors in an oversized bucket."""
    weighted = members.withColumns(
        {"copies": F.lit(1).cast("long"), "load": F.lit(1 / projection.block_vectors)}
    )
    embeddings = weighted.join(
        vectors.withColumnRenamed("id", "vec_id"), "vec_id"
    ).select("id", "copies", "embedding")
    blocks = Blocks(weighted)
    return (
        blocks.link(blocks.own_group(), embeddings, partial(_compare, projection))
        .join(members.selectExpr("id", "component AS a"), "id")
        .join(members.selectExpr("id AS root", "component AS b"), "root")
        .filter("a <> b")
        .select("a", "b")
        .distinct()
    )


def _find_window_edges(
    vectors: DataFrame,
    sketches: DataFrame,
    projection: ProjectionConfig,
    codes: DataFrame,
) -> DataFrame:
    """Return spanning edges for the verified sliding-window matches in a batch of passes."""
    positions = with_global_row_number(codes, ["pass", "length", "code", "id"]).select(
        "id", "position"
    )
    # Each segment overlaps the next by one window, so no window is truncated at a boundary.
    segment_size = _WINDOWS_PER_SEGMENT * projection.window
    segments_sql = f"array_distinct(array(position DIV {segment_size}, (position - {projection.window}) DIV {segment_size}))"
    segmented = positions.join(sketches, "id").selectExpr(
        "*", f"explode({segments_sql}) AS segment"
    )
    screened = materialize(
        _apply_per_segment(
            segmented, partial(_screen_windows, projection), _SCREENED_SCHEMA
        )
    )
    ambiguous_vectors = screened.filter("in_doubt").join(vectors, "id")
    verified_edges = _apply_per_segment(
        ambiguous_vectors, partial(_link_windows, projection), "a long, b long"
    )
    return verified_edges.union(screened.filter("id <> root").select("id", "root"))


def _apply_per_segment(
    df: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def sort_and_compare(segment: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [compare(rows) for rows in group_by_dimension(segment.sort_by("position"))]
        )

    return df.groupBy("segment").applyInArrow(sort_and_compare, schema)


def _compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantise vectors to int8. ``error`` bounds the distance between the normalised vector and sketch."""
    for batch in batches:
        for rows in group_by_dimension(pa.table(batch)):
            unit_vectors = _unit_vectors(rows)
            quantised = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
            )
            error = np.linalg.norm(
                unit_vectors
                - quantised / np.linalg.norm(quantised, axis=1, keepdims=True),
                axis=1,
            )
            sketches = list_array(
                unit_vectors.shape[1] * np.arange(len(unit_vectors) + 1),
                quantised.astype(np.int8).ravel(),
            )
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "embedding": sketches,
                    "error": error + _ROUNDING_TOLERANCE,
                }
            )


def _compute_lsh_codes(
    projection: ProjectionConfig,
    passes: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bit_weights = 1 << np.arange(CODE_BITS, dtype=np.int64)
    for batch in batches:
        for rows in group_by_dimension(pa.table(batch)):
            unit_vectors = _unit_vectors(rows)
            for pass_id in passes:
                planes = np.random.default_rng([projection.seed, pass_id]).normal(
                    size=(unit_vectors.shape[1], CODE_BITS)
                )
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "pass": np.full(len(unit_vectors), pass_id, np.int32),
                        "length": np.full(
                            len(unit_vectors), unit_vectors.shape[1], np.int32
                        ),
                        "code": (unit_vectors @ planes > 0) @ bit_weights,
                    }
                )


def _screen_windows(
    projection: ProjectionConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Assign each sketch a ``root`` from definite matches and flag ambiguous ones as ``in_doubt``.

    A sketch is ambiguous if it has a candidate match in another component.
    """
    ids = rows["id"].to_numpy()
    errors = rows["error"].to_numpy()
    radius = math.sqrt(2 - 2 * projection.threshold)
    left, right, cosines = _find_similar_pairs(
        _unit_vectors(rows), projection.window, 1 - (radius + 2 * errors.max()) ** 2 / 2
    )
    is_definite_match = (
        np.sqrt(np.maximum(2 - 2 * cosines, 0)) + errors[left] + errors[right] <= radius
    )
    roots = find_component_roots(ids, left[is_definite_match], right[is_definite_match])
    is_cross_component = roots[left] != roots[right]
    is_ambiguous = np.zeros(len(ids), bool)
    is_ambiguous[left[is_cross_component]] = is_ambiguous[right[is_cross_component]] = (
        True
    )
    columns = {name: rows[name] for name in ("id", "segment", "position")}
    return pa.record_batch({**columns, "root": roots, "in_doubt": is_ambiguous}).filter(
        is_ambiguous | (roots != ids)
    )


def _link_windows(projection: ProjectionConfig, rows: pa.RecordBatch) -> pa.RecordBatch:
    ids = rows["id"].to_numpy()
    left, right, _ = _find_similar_pairs(
        _unit_vectors(rows), projection.window, projection.threshold
    )
    roots = find_component_roots(ids, left, right)
    return pa.record_batch({"a": ids[roots != ids], "b": roots[roots != ids]})


def _find_similar_pairs(
    unit_vectors: np.ndarray, window: int, threshold: float
) -> list[np.ndarray]:
    """Return both indices and the cosine of each pair at most ``window`` rows apart that meets ``threshold``."""
    matches = []
    for start in range(0, len(unit_vectors), window):
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[start : start + 2 * window].T
        )
        left, right = np.nonzero(np.tril(np.triu(cosines >= threshold, 1), window))
        matches.append((start + left, start + right, cosines[left, right]))
    return [np.concatenate(column) for column in zip(*matches)]


def _compare(
    projection: ProjectionConfig, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    return _unit_vectors(left) @ _unit_vectors(right).T >= projection.threshold


def _count_links(members: DataFrame, projection: ProjectionConfig) -> DataFrame:
    blocks = Blocks(
        _with_core_flag(members, projection).withColumn(
            "load", F.lit(1 / projection.block_vectors)
        )
    )
    links = blocks.link(
        blocks.own_group(), members.drop("group"), partial(_compare, projection)
    )
    return links.groupBy("id").agg(*named(n_links="sum(n_links)"))


def _with_core_flag(members: DataFrame, projection: ProjectionConfig) -> DataFrame:
    """Flag vectors within half the threshold angle of their component's centroid as ``in_core``.

    A component's core vectors are guaranteed to match each other.
    """
    centroids = (
        members.selectExpr("group", "posexplode(embedding) AS (axis, x)")
        .groupBy("group", "axis")
        .agg(*named(x="avg(double(x))"))
        .groupBy("group")
        .agg(*named(centre="array_sort(collect_list(struct(axis, x))).x"))
    )
    dot = "aggregate(zip_with({}, {}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)".format
    norms = f"sqrt({dot('embedding', 'embedding')}) * sqrt({dot('centre', 'centre')})"
    # The margin sends borderline pairs, which rounding could misclassify, to the exact comparison.
    min_cosine = math.cos(math.acos(projection.threshold) / 2) + 1e-9
    in_core = f"coalesce(try_divide({dot('embedding', 'centre')}, {norms}) BETWEEN {min_cosine}D AND 2, false)"
    return lookup_join(
        members, materialize(centroids), "group", spread_by="id"
    ).withColumn("in_core", F.expr(in_core))


def _unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    vectors = to_matrix(rows["embedding"])
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
