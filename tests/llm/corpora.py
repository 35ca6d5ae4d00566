"""Small synthetic corpora and edge-case inputs that every operator must handle."""

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "a b block copies count cut_at digest draw end epoch fault group header id ids length load offset page "
    "part place position queue rank removed root row runs score shard size spans start taken target uses _salt"
).split()

parametrize_join_strategies = pytest.mark.parametrize(
    "as_if_large", [False, True], ids=["broadcast", "shuffled"], indirect=True
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = ["ka", "lo", "mi", "ne", "ru", "sé", "ta", "vo", "wi", "zu"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_words(rng, 1)
    return words


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def documents(spark, texts: list[str | None]) -> DataFrame:
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    return with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3, "doc_id")
    )


def reference_connected_components(
    n_nodes: int, edges: set[tuple[int, int]]
) -> list[int]:
    roots = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
