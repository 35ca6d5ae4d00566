"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish
time is its source's cumulative word count divided by the source's target. Sorting by finish time
interleaves the sources in the target proportions throughout the mix, which ends when the word
budget is exhausted. Both running totals are range-partitioned, so no source is forced into a
single task. Texts are scanned once to count words and are excluded from the sort.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import literal, named
from lanewise.llm.rows import deduplicate_by_id
from lanewise.llm.words import WORD_PATTERN
from lanewise.operators.joins import broadcast_if_small, lookup_join
from lanewise.operators.lineage import materialize
from lanewise.operators.sequence import (
    sum_before,
    with_window_columns_by_range,
    with_global_row_number,
)

Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a transform that assigns weights by source name, using ``default`` for unlisted sources."""
    cases = " ".join(
        f"WHEN source <=> {literal(name)} THEN {float(weight)}D"
        for name, weight in weights.items()
    )
    weight_expr = f"CASE WHEN false THEN 0D {cases} ELSE {float(default)}D END"
    return lambda sources: sources.withColumn("weight", F.expr(weight_expr))


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Return a transform that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    weight_expr = f"array({', '.join(f'{float(value)}D' for value in weights)})[int((position - 1) % {len(weights)})]"
    return lambda sources: with_global_row_number(
        sources, [F.asc_nulls_last("source")]
    ).withColumn("weight", F.expr(weight_expr))


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``budget`` times the corpus word count across sources by weight.

    Each source is capped at ``max_epochs`` times its word count; any shortfall is reallocated to the others.
    With ``cut_documents``, a source's last document is truncated to fit the source's target.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    cut_documents: bool = False
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "The budget cannot be negative, and there is at least one epoch."
            )


class MixPlan:
    """A deterministic mixing plan for documents with ``doc_id``, ``text`` and ``source`` columns.

    Null or blank texts have size 0 and are never sampled; long texts are counted in full. Null is
    treated as a separate source. Ties in finish time are broken by source name. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns are only
    returned by ``documents``. Empty input produces empty output.
    """

    def __init__(self, documents: DataFrame, config: MixConfig):
        self._documents = deduplicate_by_id(documents, "doc_id", "text")
        self._sizes = materialize(
            self._documents.selectExpr(
                "doc_id",
                "struct(string(source) AS source) AS queue",
                f"CAST(regexp_count(coalesce(string(text), ''), {literal(WORD_PATTERN)}) AS long) AS size",
            )
        )
        self._targets = materialize(_targets(self._sizes, config))
        self._sized = lookup_join(
            self._sizes, self._targets, "queue", spread_by="doc_id"
        )
        budget = self._targets.selectExpr(
            "sum(floor(target))" if config.cut_documents else "sum(target)"
        )
        self._schedule = materialize(
            _schedule(self._sized, round(budget.first()[0] or 0), config)
        )

    def schedule(self) -> DataFrame:
        """Return one row per document occurrence: zero-based ``position``, ``doc_id``, ``epoch`` and words ``taken``."""
        return self._schedule.select("position", "doc_id", "epoch", "taken")

    def summary(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, source ``target``, ``taken`` and ``source`` per document."""
        sampled_word_counts = self._schedule.groupBy("doc_id").agg(
            *named(taken="sum(taken)")
        )
        return self._sized.join(sampled_word_counts, "doc_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "queue.source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, once per scheduled occurrence and unordered. Truncation keeps the leading words."""
        columns = self._documents.columns
        occurrences = self._schedule.groupBy("doc_id").agg(
            *named(uses="collect_list(IF(taken < size, taken, -1))")
        )
        words_expr = f"regexp_extract_all(row.text, {literal(WORD_PATTERN + r'[\x20\x09-\x0D]*')}, 0)"
        text_expr = f"IF(cut_at < 0, row.text, array_join(slice({words_expr}, 1, int(cut_at)), ''))"
        return (
            self._documents.select("doc_id", F.struct("*").alias("row"))
            .join(broadcast_if_small(materialize(occurrences)), "doc_id")
            .selectExpr("row", "explode(uses) AS cut_at")
            .select(F.col("row").withField("text", F.expr(text_expr)).alias("row"))
            .select("row.*")
            .toDF(*columns)
        )


def _targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute per-source word targets by water-filling until the budget is allocated or all sources are capped."""
    source_sizes = (
        doc_sizes.groupBy("queue")
        .agg(*named(source_size="sum(size)"))
        .select("*", "queue.source")
    )
    sources = materialize(
        config.weights(materialize(source_sizes)).selectExpr(
            "queue",
            "source_size",
            "weight",
            f"IF(weight > 0, {config.max_epochs} * source_size, 0) AS most",
        )
    )
    words_per_weight, n_capped = 0.0, None
    while words_per_weight < math.inf:
        is_capped = f"(most <= {words_per_weight!r}D * greatest(weight, 0))"
        state = sources.selectExpr(
            f"count_if({is_capped}) AS n_full",
            f"{float(config.budget)}D * sum(source_size) - sum(IF({is_capped}, most, 0)) AS words",
            f"sum(IF({is_capped}, 0, weight)) AS weight",
        ).first()
        if state.n_full == n_capped:
            break
        n_capped = state.n_full
        words_per_weight = (
            max(words_per_weight, state.words / state.weight)
            if state.weight
            else math.inf
        )
    target = F.least(
        F.col("most").cast("double"),
        F.when(F.col("most") > 0, F.col("weight") * words_per_weight),
    )
    return sources.select("queue", "source_size", target.alias("target"))


def _schedule(doc_sizes: DataFrame, budget: int, config: MixConfig) -> DataFrame:
    queued = doc_sizes.filter("size > 0 AND target > 0").selectExpr(
        "queue",
        "doc_id",
        "size",
        "target",
        f"explode(sequence(0, {config.max_epochs - 1})) AS epoch",
    )
    sort_keys = ["epoch", F.xxhash64("doc_id", "epoch", F.lit(config.seed)), "doc_id"]
    queued = with_window_columns_by_range(
        queued, ["queue"], sort_keys, before=sum_before("size")
    )
    remaining_expr = "floor(target) - before"
    taken_expr = (
        f"IF({remaining_expr} > 0, least(size, {remaining_expr}), size)"
        if config.cut_documents
        else "size"
    )
    finish_times = queued.selectExpr(
        "0 AS mix",
        "queue",
        "doc_id",
        "epoch",
        "size",
        f"{taken_expr} AS taken",
        "(before + taken) / target AS finish",
    )
    ordered = with_window_columns_by_range(
        finish_times,
        ["mix"],
        ["finish", "queue", "epoch", "doc_id"],
        position=sum_before("1"),
        spent=sum_before("taken"),
    )
    return ordered.filter(f"spent < {budget}").select(
        "position", "doc_id", "epoch", "size", "taken"
    )
