"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import string
from collections import Counter
from itertools import combinations

import pytest

from lanewise.llm import jaccard
from lanewise.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_jaccard_clusters(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    tokenized = [words_of(text and text.translate(ASCII_LOWER)) for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in tokenized
    ]
    edges = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    }
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_connected_components(len(shingle_sets), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    rng = random.Random(6)
    shared_prefix, cluster_base, chain_doc, boundary_doc = (
        random_words(rng, n) for n in (60, 120, 100, 14)
    )
    texts = [shared_prefix + random_words(rng, rng.randint(0, 30)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [chain_doc := apply_random_edits(rng, chain_doc, 1) for _ in range(30)]
    for base in (random_words(rng, rng.randint(1, 150)) for _ in range(60)):
        texts += [base, apply_random_edits(rng, base, rng.randint(0, 3))]
    long_doc = random_words(rng, 20_000)
    texts += [
        boundary_doc,
        boundary_doc[:12],
        boundary_doc[3:],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:15_000],
        ["la"] * 9,
        ["la"] * 5,
    ]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        None,
        "",
        " \n",
        " ",
        "A\tb",
        "a b ",
        "b a",
        "É",
        "é",
        "a\xa0b",
    ]


@pytest.mark.parametrize(
    ("similarity", "count_links", "as_if_large"),
    [
        (SimilarityConfig(), True, False),
        (SimilarityConfig(block_sets=16, block_shingles=5_000), True, True),
        (SimilarityConfig(block_sets=16), False, False),
        (SimilarityConfig(shingle_words=2, percent=50, block_sets=40), True, False),
    ],
    indirect=["as_if_large"],
)
def test_components_and_link_counts_match_brute_force(
    spark, similarity, count_links, as_if_large
):
    texts = make_near_duplicate_texts()
    expected = reference_jaccard_clusters(
        texts, similarity.shingle_words, similarity.percent
    )
    components_df = jaccard_components(documents(spark, texts), similarity, count_links)
    assert collect_sorted(components_df) == [row[: 3 + count_links] for row in expected]


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the candidate pairs compared in tiles."""
    pair_count = spark.sparkContext.accumulator(0)
    original_compare = jaccard._compare

    def count_and_compare(similarity, left, right):
        pair_count.add(len(left) * len(right))
        return original_compare(similarity, left, right)

    monkeypatch.setattr(jaccard, "_compare", count_and_compare)
    return pair_count


def test_counts_links_in_tight_cluster_without_all_pairs_comparison(spark, compared):
    base = " ".join(random_words(random.Random(7), 100))
    texts = [f"{base} copy{doc_id}" for doc_id in range(3_000)] + [base] * 3_000
    components_df = jaccard_components(documents(spark, texts), count_links=True)
    assert collect_sorted(components_df.groupBy("component_id", "n_links").count()) == [
        (0, 5_999, 6_000)
    ]
    assert compared.value < len(texts)


def test_splits_loose_cluster_without_all_pairs_comparison(spark, compared):
    rng = random.Random(18)
    base = random_words(rng, 150)
    texts = [
        " ".join(
            f"copy{doc_id}" if position in edited_positions else word
            for position, word in enumerate(base)
        )
        for doc_id in range(6_000)
        for edited_positions in [rng.sample(range(5, 145, 5), doc_id % 6)]
    ]
    components_df = jaccard_components(documents(spark, texts))
    assert collect_sorted(components_df, "doc_id", "component_id") == [
        (n, n if n % 6 > 3 else 0) for n in range(6_000)
    ]
    assert compared.value < len(texts)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, "x y"),
        (2, "X y"),
        (2, "X y"),
        (4, None),
        (5, None),
        (6, "a"),
        (6, "b"),
        (None, "x y"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)).select(
        "id", "text", "row", "count", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (2, "X y"),
        (4, None),
        (5, None),
        (6, "b"),
    ]


def test_empty_input_returns_empty_output(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
