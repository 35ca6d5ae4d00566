"""Tests for mixing sources by weighted fair queueing."""

import random
from collections import Counter

import pytest

from lanewise.llm.mixing import MixPlan, MixConfig, cyclic_weights, named_weights
from lanewise.llm.queries import default_mix_config
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    parametrize_join_strategies,
    with_conflicting_columns,
)


def corpus(spark, doc_sizes: list[tuple]):
    rows = [
        (doc_id, "w \n" * size, source)
        for doc_id, (source, size) in enumerate(doc_sizes)
    ]
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))


@parametrize_join_strategies
def test_redistributes_excess_budget_from_capped_sources(spark, as_if_large):
    # Sorted by code point, the sources get weights 3, 1, 2, 3 and 1 and share a 1,500-word budget.
    word_counts = {"B": 50, "a": 600, "b": 0, "é": 250, None: 100}
    doc_sizes = [
        (source, 10)
        for source, total in word_counts.items()
        for _ in range(total // 10)
    ] + [("b", 0)]
    summary_df = MixPlan(
        corpus(spark, doc_sizes), default_mix_config(cut_documents=True)
    ).summary()
    assert collect_sorted(
        summary_df.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 100, 200, 200),
        ("B", 50, 100, 100),
        ("a", 600, 700, 700),
        ("b", 0, 0, 0),
        ("é", 250, 500, 500),
    ]
    assert collect_sorted(
        summary_df.filter("source = 'a'").groupBy("taken").count()
    ) == [(10, 50), (20, 10)]


def test_schedule_follows_weighted_fair_queueing_regardless_of_partitioning(spark):
    rng = random.Random(2)
    doc_sizes = [(rng.choice("aaaabc"), rng.randint(1, 30)) for _ in range(600)]
    config = MixConfig(
        named_weights({"a": 2, "b": 1, "c": 1}), budget=0.8, max_epochs=2
    )
    schedule = collect_sorted(MixPlan(corpus(spark, doc_sizes), config).schedule())
    assert (
        collect_sorted(
            MixPlan(corpus(spark, doc_sizes).repartition(7), config).schedule()
        )
        == schedule
    )

    budget = round(0.8 * sum(size for _, size in doc_sizes))
    scheduled_words = Counter()
    virtual_finish_times = []
    for _, doc_id, _, taken in schedule:
        source, size = doc_sizes[doc_id]
        assert taken == size and scheduled_words.total() < budget
        scheduled_words[source] += size
        virtual_finish_times.append(
            scheduled_words[source] / (2 if source == "a" else 1)
        )
    assert virtual_finish_times == sorted(virtual_finish_times)
    assert [position for position, *_ in schedule] == list(range(len(schedule)))
    assert scheduled_words.total() >= budget
    assert scheduled_words == pytest.approx(
        {"a": budget / 2, "b": budget / 4, "c": budget / 4}, abs=45
    )
    source_a_doc_ids = [
        doc_id for _, doc_id, *_ in schedule if doc_sizes[doc_id][0] == "a"
    ]
    assert source_a_doc_ids != sorted(source_a_doc_ids)


def test_truncates_long_document_and_handles_edge_case_rows(spark):
    rows = [(1, "w " * 100_000, None)] * 2 + [
        (2, None, None),
        (3, " ", "x"),
        (None, "lost", "x"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    mix = MixPlan(docs_df, default_mix_config(cut_documents=True))
    assert collect_sorted(mix.summary(), "doc_id", "size", "taken") == [
        (1, 100_000, 150_000),
        (2, 0, 0),
        (3, 0, 0),
    ]
    assert mix.documents().columns == docs_df.columns
    assert collect_sorted(mix.documents(), "length(text)", "row") == [
        (100_000, "clash"),
        (200_000, "clash"),
    ]


def test_oversized_budget_uses_all_epochs_of_weighted_sources(spark):
    mix = MixPlan(
        corpus(spark, [("a", 3), (None, 4), ("c", 5)]),
        MixConfig(named_weights({"a": 1, None: 9}), 7, 2),
    )
    assert collect_sorted(mix.summary(), "doc_id", "target", "taken") == [
        (0, 6, 6),
        (1, 8, 8),
        (2, 0, 0),
    ]


def test_empty_input_returns_empty_output(spark):
    mix = MixPlan(corpus(spark, []), MixConfig(cyclic_weights([1])))
    assert mix.summary().isEmpty() and mix.documents().isEmpty()
