"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple orderings.

Under any global ordering of shingles, two sets that meet the threshold must share a shingle in
their prefixes, the first ``n - ceil(threshold * n) + 1`` of their ``n`` shingles. A candidate pair
is therefore verified only if it passes the prefix filter under each of these orderings:

1. Shingles known to be unique first. Most documents have only unique shingles in their prefix
   and are pruned before their sets are materialized.
2. Ascending document frequency. Sets that share a prefix shingle are compared in a tile,
   provided that enough shingles follow it in both (positional filtering).
3. Several pseudo-random orderings, which need no statistics and are applied within each tile.

Shingles are represented as 64-bit hashes. The filters allow false positives but no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    is_run_start,
    slice_text_batches,
)
from lanewise.llm.links import NEEDS_COMPARISON, Blocks
from lanewise.llm.repeats import (
    Fingerprints,
    estimate_bucket_count,
    find_repeated_positions,
)
from lanewise.llm.rows import deduplicate_by_id
from lanewise.llm.words import split_words, window_hashes
from lanewise.operators.graph import connected_components
from lanewise.operators.joins import broadcast_if_small, lookup_join
from lanewise.operators.lineage import materialize

_COLUMN_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``percent`` percent.

    Each shingle has ``shingle_words`` words. The remaining fields only affect performance. A block
    holds about ``block_sets`` sets or ``block_shingles`` shingles, whichever limit is reached first.
    """

    shingle_words: int = 5
    percent: int = 80
    random_orders: int = 2
    block_sets: int = 1_024
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100."
            )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length: one more than the number of shingles a matching set may lack."""
        return size * (100 - self.percent) // 100 + 1

    def screened(self, shingles: np.ndarray) -> np.ndarray:
        """Sample the shingles in a fixed hash range that is wide enough to fill most prefixes."""
        fraction = min(1.0, 1.15 - self.percent / 100)
        return shingles[
            : np.searchsorted(shingles, np.uint64(fraction * (2**64 - 2**11)), "right")
        ]


def jaccard_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each document.

    ``component_id`` is the minimum id in the connected component. Members of a large group that
    match its leader are not compared with each other. Exact link counts only allow this shortcut
    within half the distance threshold, so ``count_links`` is slower on data with many near-duplicates.

    A text shorter than one shingle counts as a single shingle. Null or blank texts have no shingles
    and never match. Long texts are not truncated, and the threshold is inclusive. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns are ignored.
    Empty input produces empty output.
    """
    docs = documents.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)")
    components = _find_components(
        deduplicate_by_id(docs, "doc_id", "text"), similarity, count_links
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each component, preserving all columns.

    Edge cases are handled as in ``jaccard_components``, so null and blank texts are all retained.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    docs = documents.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)")
    duplicates = _find_components(docs, similarity, count_links=False).filter(
        "doc_id <> component_id"
    )
    duplicate_ids = broadcast_if_small(materialize(duplicates.select("doc_id")))
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    sets = materialize(_prefilter_sets(docs, similarity))
    candidates = sets.filter("digest IS NOT NULL")
    digest_groups = materialize(
        candidates.groupBy("digest").agg(*named(id="min(doc_id)", copies="count(*)"))
    )
    distinct_sets = candidates.selectExpr(
        "doc_id AS id", "n_shingles", "shingles"
    ).join(broadcast_if_small(digest_groups.drop("digest")), "id")
    links = materialize(_find_links(distinct_sets, similarity, count_links))
    components = connected_components(links.selectExpr("id AS a", "root AS b")).toDF(
        "id", "component"
    )
    link_counts = links.groupBy("id").agg(*named(n_links="sum(n_links)"))
    digest_components = (
        digest_groups.join(components, "id", "left")
        .join(link_counts, "id", "left")
        .selectExpr(
            "digest",
            "coalesce(component, id) AS root",
            "copies - 1 + coalesce(n_links, 0) AS n",
        )
    )
    # Pruned documents have a null digest. Keep them out of the join, where they would skew one task.
    singletons = sets.filter("digest IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id", "0L AS n_links"
    )
    joined = lookup_join(
        candidates.drop("shingles"),
        materialize(digest_components),
        "digest",
        spread_by="doc_id",
    )
    return singletons.union(joined.select("doc_id", "n_shingles", "root", "n"))


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts
    widths = np.minimum(counts, width)
    n_windows = np.where(counts > 0, counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    window_widths = np.repeat(widths, n_windows)
    shingles = np.empty(len(starts), np.uint64)
    is_full_width = window_widths == width
    shingles[is_full_width] = window_hashes(hashes, starts[is_full_width], width)
    for idx in np.flatnonzero(~is_full_width):
        shingles[idx] = xxhash.xxh3_64_intdigest(
            hashes[starts[idx] :][: window_widths[idx]].tobytes()
        )
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(n_windows))
    )
    return [values[is_run_start(values)] for values in sorted_shingles]


def _prefilter_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's set size, plus ``shingles`` and ``digest`` if it passes the first prefix filter."""
    repeats = find_repeated_positions(
        docs,
        partial(_fingerprint_prefix_shingles, similarity),
        estimate_bucket_count(docs),
    )
    with_counts = docs.join(
        broadcast_if_small(materialize(repeats.select("doc_id", "n_repeated"))),
        "doc_id",
        "left",
    )
    return with_counts.mapInArrow(
        partial(_build_candidate_sets, similarity),
        "doc_id long, n_shingles long, digest binary, shingles array<long>",
    )


def _fingerprint_prefix_shingles(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Fingerprints:
    sampled = [
        similarity.screened(values)
        for values in compute_shingle_sets(batch["text"], similarity.shingle_words)
    ]
    keys, rows = _flatten_sets(sampled)
    return Fingerprints(rows, np.zeros(len(keys), np.int32), keys, routes=keys)


def _build_candidate_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(values) for values in sets])
        n_sampled = np.array([len(similarity.screened(values)) for values in sets])
        n_unique = n_sampled - batch["n_repeated"].fill_null(0).to_numpy()
        candidate_mask = n_unique < similarity.prefix_length(sizes)
        candidates = [
            values if is_candidate else values[:0]
            for values, is_candidate in zip(sets, candidate_mask)
        ]
        digests = [
            xxhash.xxh3_128_digest(values.tobytes()) if len(values) else None
            for values in candidates
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": list_array(
                    lengths_to_offsets(sizes * candidate_mask),
                    np.concatenate(candidates).view(np.int64),
                ),
            }
        )


def _find_links(
    sets: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Group sets by the leader of their most frequent prefix shingle, then compare candidate block pairs."""
    prefixes = materialize(_select_rarest_prefixes(sets, similarity))
    shingle_stats = prefixes.groupBy("shingle").agg(
        *named(
            size="count(*)",
            leader="max_by(id, shiftleft(typicality, 32) + pmod(xxhash64(id), 4294967296))",
        )
    )
    grouped = materialize(
        prefixes.join(materialize(shingle_stats.filter("size > 1")), "shingle")
        .groupBy("id", "n_shingles")
        .agg(
            *named(
                group="max(struct(size, leader)).leader",
                prefix="collect_list(struct(shingle, reach))",
            )
        )
    )
    load_expr = f"least(greatest(1 / {similarity.block_sets}, n_shingles / {similarity.block_shingles}), 1)"
    members = grouped.join(sets.drop("n_shingles"), "id").withColumn(
        "load", F.expr(load_expr)
    )
    core_members = _find_core_members(members, sets, similarity, count_links)
    blocks = Blocks(members.join(core_members, "id", "left").fillna({"in_core": False}))
    payloads = members.selectExpr(
        "id", "copies", "prefix.shingle AS prefix", "shingles"
    )
    return blocks.link(
        _find_candidate_blocks(grouped.join(blocks.homes, "id")),
        payloads,
        partial(_compare, similarity),
    )


def _select_rarest_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shared shingles in each set's rarest-first prefix, with a combined frequency score.

    The overlap of two sets is bounded by the number of shingles from their first shared one onward.
    ``reach`` is the largest size of the other set at which that overlap still meets the threshold.
    """
    percent = similarity.percent
    postings = sets.selectExpr("id", "n_shingles", "explode(shingles) AS shingle")
    # Materialize so that both join inputs are plain shuffles, which lets Spark split skewed partitions.
    frequencies = materialize(
        postings.groupBy("shingle").agg(*named(n="count(*)")).filter("n > 1")
    )
    return (
        postings.join(frequencies, "shingle")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY id ORDER BY n DESC, shingle DESC) AS n_left",
        )
        .filter(f"100L * n_left >= {percent} * n_shingles")
        .selectExpr(
            "id",
            "n_shingles",
            "shingle",
            f"({100 + percent}L * n_left) DIV {percent} - n_shingles AS reach",
            "floor(1e6 * log1p(sum(n) OVER (PARTITION BY id) / n_shingles)) AS typicality",
        )
    )


def _find_candidate_blocks(prefixes: DataFrame) -> DataFrame:
    """For each set, find the blocks that share a prefix shingle and satisfy the size bound in both directions."""
    postings = prefixes.selectExpr("id", "home", "n_shingles", "inline(prefix)")
    inverted_index = materialize(
        postings.groupBy("shingle", "home.part", "home.block")
        .agg(*named(smallest="min(n_shingles)", reach="max(reach)"))
        .groupBy("shingle", "part")
        .agg(*named(blocks="collect_list(struct(block, smallest, reach))"))
    )
    return (
        postings.join(inverted_index, "shingle")
        .filter(NEEDS_COMPARISON)
        .selectExpr(
            "id",
            "part",
            "explode(filter(blocks, b -> b.smallest <= reach AND n_shingles <= b.reach).block)",
        )
        .toDF("id", "part", "block")
        .distinct()
    )


def _find_core_members(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Find the members that are close to their group leader, for groups larger than one block.

    By the triangle inequality, sets within half the Jaccard distance threshold of a leader all match each other.
    """
    large_groups = (
        members.groupBy("group")
        .agg(*named(load="sum(load)"))
        .filter("load > 1")
        .select("group")
    )
    leaders = sets.selectExpr("id AS group", "shingles AS leading").join(
        broadcast_if_small(materialize(large_groups)), "group"
    )
    doubled_percent = similarity.percent + (100 if count_links else similarity.percent)
    return (
        lookup_join(members, materialize(leaders), "group", spread_by="id")
        .selectExpr(
            "id",
            "size(array_intersect(shingles, leading)) AS shared",
            "n_shingles + size(leading) AS n",
        )
        .filter(f"200L * shared >= {doubled_percent} * (n - shared)")
        .selectExpr("id", "true AS in_core")
    )


def _compare(
    similarity: SimilarityConfig, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    """Return the match matrix of two blocks by applying each prefix filter and verifying the remaining pairs."""
    sides = [_to_numpy_arrays(block["shingles"]) for block in (left, right)]
    candidates = left["id"].to_numpy()[:, None] != right["id"].to_numpy()
    candidates &= (
        _intersection_sizes(
            _to_numpy_arrays(left["prefix"]), _to_numpy_arrays(right["prefix"])
        )
        > 0
    )
    for stage in range(similarity.random_orders + 1):
        rows, columns = np.flatnonzero(candidates.any(1)), np.flatnonzero(
            candidates.any(0)
        )
        if not len(rows):
            break
        left_sets, right_sets = [sides[0][row] for row in rows], [
            sides[1][column] for column in columns
        ]
        if stage < similarity.random_orders:
            passed = (
                _intersection_sizes(
                    *(
                        _random_prefixes(sets, stage, similarity)
                        for sets in (left_sets, right_sets)
                    )
                )
                > 0
            )
        else:
            intersection_sizes = _intersection_sizes(left_sets, right_sets)
            union_sizes = (
                np.add.outer(list(map(len, left_sets)), list(map(len, right_sets)))
                - intersection_sizes
            )
            passed = 100 * intersection_sizes >= similarity.percent * union_sizes
        candidates[np.ix_(rows, columns)] &= passed
    return candidates


def _random_prefixes(
    sets: Sequence[np.ndarray], seed: int, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return [
        np.sort(splitmix64(values, seed))[: similarity.prefix_length(len(values))]
        for values in sets
    ]


def _intersection_sizes(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shared elements."""
    values, set_indices = _flatten_sets([*left_sets, *right_sets])
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_indices = set_indices[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for first_column in range(
        0, columns[-1] + 1 if len(columns) else 0, _COLUMN_BATCH_SIZE
    ):
        start, end = np.searchsorted(
            columns, (first_column, first_column + _COLUMN_BATCH_SIZE)
        )
        incidence = np.zeros(
            (len(left_sets) + len(right_sets), columns[end - 1] - first_column + 1),
            np.float32,
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        overlaps += (
            incidence[: len(left_sets)] @ incidence[len(left_sets) :].T
        ).astype(np.int64)
    return overlaps


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.values.to_numpy()
    return [values[start:end] for start, end in pairwise(lists.offsets.to_numpy())]


def _flatten_sets(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
