"""Tests for substring deduplication against a brute-force reference that counts every word window."""

import random
from collections import Counter

import pytest

from lanewise.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    random_words,
    words_of,
)


def reference_substring_dedup(texts: list[str | None], width: int) -> list[tuple]:
    word_lists = list(map(words_of, texts))
    windows = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in word_lists
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    rows = []
    for doc_id, (words, doc_windows) in enumerate(zip(word_lists, windows)):
        duplicate_positions = {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        rows.append((doc_id, len(words), len(duplicate_positions), deduplicated_text))
    return rows


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize(
    ("width", "as_if_large"),
    [(35, False), (35, True), (50, False), (4, False), (1, False)],
    indirect=["as_if_large"],
)
def test_removes_repeated_passages_at_every_alignment(spark, width, as_if_large):
    rng = random.Random(width)
    texts = []
    for shift in range(31 * 8):
        passage = random_words(rng, width + shift % 3 - 1)
        texts += [
            random_words(rng, prefix_length) + passage + random_words(rng, shift % 4)
            for prefix_length in divmod(shift, 31)
        ]
    shared_passage = random_words(rng, 60)
    long_doc = random_words(rng, 30_000)
    texts += [
        random_words(rng, rng.randint(0, 30))
        + apply_random_edits(rng, shared_passage, n % 2)
        for n in range(300)
    ]
    texts += [long_doc + long_doc[100:160], ["la"] * (width + 1), ["li"] * width]
    texts = [
        *map(" ".join, texts),
        None,
        "",
        " \t",
        "\n".join(shared_passage),
        " ".join(shared_passage).upper(),
        "a\xa0b  c ",
    ]
    result_df = remove_repeated_passages(documents(spark, texts), width)
    assert collect_sorted(
        result_df, "doc_id", "n_words", "n_removed", "text"
    ) == reference_substring_dedup(texts, width)


def test_counts_duplicate_rows_once_and_reports_removed_ranges(spark):
    rows = [(1, "a b c d")] * 2 + [(None, "a b c d"), (2, "x p q r y"), (3, "p q r")]
    result_df = remove_repeated_passages(make_df(spark, rows, DOCUMENT_SCHEMA), 3)
    assert collect_sorted(result_df, "doc_id", "removed", "text") == [
        (1, [], "a b c d"),
        (2, [(1, 4)], "x y"),
        (3, [(0, 3)], ""),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_corpus_and_null_text(spark, texts):
    assert collect_sorted(
        remove_repeated_passages(documents(spark, texts)), "n_words", "text"
    ) == [(0, "")] * len(texts)
