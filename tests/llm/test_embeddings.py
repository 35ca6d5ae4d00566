"""Tests for embedding deduplication and exact top-k search against brute-force matrix products."""

import math

import numpy as np
import pytest

from lanewise.llm.embedding_dedup import ProjectionConfig, find_near_duplicate_vectors
from lanewise.llm.search import TilingConfig, top_k
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    parametrize_join_strategies,
    reference_connected_components,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None], [1.0, math.nan], [1.0, -math.inf]]


def table(spark, vectors):
    return with_conflicting_columns(
        make_df(spark, list(enumerate(vectors)), EMBEDDING_SCHEMA).repartition(
            3, "vec_id"
        )
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


@parametrize_join_strategies
def test_clusters_larger_than_window_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(8)
    base = normalize_vectors(rng.normal(size=(100, 32)))
    clusters = rotate_vectors(
        rng, np.repeat(base[:2], 150, axis=0), rng.uniform(0.965, 1, 300)
    )
    scaled_duplicates = np.repeat(base[2:3], 200, axis=0) * 1e200
    vectors = np.vstack(
        (
            base,
            clusters,
            scaled_duplicates,
            rotate_vectors(rng, base, np.full(100, 0.9)),
        )
    )
    unit_vectors = normalize_vectors(
        vectors / np.abs(vectors).max(axis=1, keepdims=True)
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = reference_connected_components(
        len(vectors), set(map(tuple, np.argwhere(adjacency).tolist()))
    )
    result_df = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), ProjectionConfig(window=16, block_vectors=32)
    )
    assert collect_sorted(result_df) == [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    ]


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(9)
    base = normalize_vectors(rng.normal(size=(3_000, 64)))
    cosines = np.where(np.arange(3_000) < 1_500, 0.950001, 0.949999)
    vectors = np.vstack((base, rotate_vectors(rng, base, cosines)))
    result_df = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), ProjectionConfig(window=32)
    )
    pairs = collect_sorted(result_df.filter("NOT kept"), "component_id", "vec_id")
    assert all(
        component_id < 1_500 and vec_id == component_id + 3_000
        for component_id, vec_id in pairs
    )
    assert len(pairs) > 0.99 * 1_500


def test_recall_is_high_within_dense_cluster(spark):
    rng = np.random.default_rng(12)
    base = normalize_vectors(rng.normal(size=(1_000, 64)))
    cluster = rotate_vectors(
        rng, np.repeat(base[:1], 1_500, axis=0), np.full(1_500, math.sqrt(0.85))
    )
    vectors = np.vstack(
        (base[1:], cluster, rotate_vectors(rng, cluster, np.full(1_500, 0.951)))
    )
    expected_degrees = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    result_df = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), ProjectionConfig(window=8)
    )
    actual_degrees = np.array(
        [degree for _, degree in collect_sorted(result_df, "vec_id", "n_links")]
    )
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.995 * expected_degrees.sum()


def test_vector_with_single_link_to_tight_cluster_joins_its_component(spark):
    rng = np.random.default_rng(13)
    centre = normalize_vectors(rng.normal(size=(1, 64)))
    cluster = rotate_vectors(
        rng, np.repeat(centre, 2_000, axis=0), np.full(2_000, 0.995)
    )
    outward_directions = normalize_vectors(0.995 * cluster[:100] - centre)
    vectors = np.vstack(
        (cluster, 0.951 * cluster[:100] + math.sqrt(1 - 0.951**2) * outward_directions)
    )
    result_df = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), ProjectionConfig(window=16)
    )
    assert (
        result_df.filter("vec_id >= 2000 AND component_id = 0 AND n_links = 1").count()
        >= 99
    )


def test_matches_use_exact_cosine_despite_quantization_error(spark):
    def make_near_axis_vector(axis: int, level: float) -> list[float]:
        return [1.0 if n == axis else level / 127 for n in range(2_000)]

    # The first pair has cosine 0.944 but quantizes to identical vectors.
    # The second pair has cosine 0.99995, which drops to 0.943 after quantization.
    vectors = [
        make_near_axis_vector(0, 0.48),
        make_near_axis_vector(0, -0.48),
        make_near_axis_vector(1, 0.49),
        make_near_axis_vector(1, 0.52),
    ]
    assert collect_sorted(
        find_near_duplicate_vectors(table(spark, vectors)),
        "vec_id",
        "n_links",
        "component_id",
    ) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 1, 2),
        (3, 1, 2),
    ]


def test_invalid_or_mismatched_vectors_have_no_links(spark):
    vectors = [*INVALID_EMBEDDINGS, [], [0.0, -0.0]] * 2 + [
        [1.0, 0.0],
        [2.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*enumerate(vectors), (14, vectors[14]), (None, [1.0, 0.0])]
    assert collect_sorted(
        find_near_duplicate_vectors(make_df(spark, rows, EMBEDDING_SCHEMA))
    ) == [
        *((n, 0, n, True) for n in range(12)),
        (12, 1, 12, True),
        (13, 1, 12, False),
        (14, 0, 14, True),
    ]


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(shard_vectors=4, block_queries=7, fan_in=5)]
)
def test_top_k_matches_full_sort_with_many_ties(spark, tiling):
    vectors = np.random.default_rng(10).choice([-0.5, -0.001, 0.25, 0.251], (300, 3))
    scores = (np.floor(256 * vectors) @ np.floor(256 * vectors).T).astype(int)
    expected = [
        (query, rank, neighbour, scores[query, neighbour])
        for query in range(0, 300, 10)
        for rank, neighbour in enumerate(
            sorted(set(range(300)) - {query}, key=lambda n: (-scores[query, n], n))[:5],
            1,
        )
    ]
    vectors_df = table(spark, vectors.tolist())
    assert (
        collect_sorted(
            top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, tiling=tiling)
        )
        == expected
    )


def test_top_k_skips_invalid_vectors_and_stays_exact_for_large_values(spark):
    large_value = (2**31 + 1) / 256
    vectors = [
        [large_value, 1.0],
        [large_value, -1.0],
        [-1e300, 0.0],
        [1.0],
        *INVALID_EMBEDDINGS,
    ]
    vectors_df = make_df(
        spark,
        [*enumerate(vectors), (1, vectors[1]), (None, [1.0, 1.0])],
        EMBEDDING_SCHEMA,
    )
    assert collect_sorted(
        top_k(vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df)
    ) == [
        (0, 1, 1, (2**31 + 1) ** 2 - 65_536),
        (0, 2, 2, 1 - 2**63),
    ]


def test_empty_input_returns_empty_output(spark):
    empty_df = table(spark, [])
    assert find_near_duplicate_vectors(empty_df).isEmpty()
    assert (
        top_k(table(spark, [[1.0]]), empty_df).isEmpty()
        and top_k(empty_df, empty_df).isEmpty()
    )
