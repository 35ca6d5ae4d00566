"""Tests for tokenisation and minimum bin slack sequence packing."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lanewise.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    cut_pieces,
    pack_minimum_slack,
    pack_documents,
    place_pieces,
)
from lanewise.llm.tokens import Encoder
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, random_words


def read_tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(3)
    fragments = [
        *"   \n\n\t\r\x1c\x85\xa0\u2003\u3000\0aZ9é'.,<😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5_000)
    ]
    ids, offsets = Encoder(read_tokenizer_definition(name)).encode(
        pa.array(["skipped", *texts]).slice(1)
    )
    expected = Tokenizer.from_str(read_tokenizer_definition(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_subset_sum_matches_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        lengths, capacity = rng.choices(
            range(3, 40, rng.randint(1, 7)), k=9
        ), rng.randint(0, 90)
        sums = (sum(subset) for n in range(10) for subset in combinations(lengths, n))
        selected = solve_subset_sum(Counter(lengths), sorted(set(lengths)), capacity)
        assert selected <= Counter(lengths)
        assert sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_minimum_slack_packs_tighter_than_first_fit():
    sequences, offsets = pack_minimum_slack(np.array([5, 4, 3, 3, 3, 2]), 10)
    assert (sequences.tolist(), offsets.tolist()) == (
        [0, 1, 0, 1, 1, 0],
        [0, 0, 5, 4, 7, 8],
    )
    with pytest.raises(ValueError):
        pack_minimum_slack(np.array([11]), 10)


def test_packs_each_token_once_with_high_utilisation(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    rng = random.Random(5)
    texts = [" ".join(random_words(rng, rng.randint(1, 40))) for _ in range(500)]
    texts += [None, "", " ".join(random_words(rng, 30_000)), *["same"] * 200]
    pieces_df = place_pieces(
        cut_pieces(documents(spark, texts), capacity=128),
        len(texts),
        128,
        pool_pieces=250,
    )
    rows = collect_sorted(
        pieces_df,
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    )

    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    for doc_id, start, length, doc_tokens, ids, *_ in rows:
        assert (start, 4 * length, doc_tokens) == (
            len(tokens_by_doc[doc_id]),
            len(ids),
            len(expected[doc_id]),
        )
        tokens_by_doc[doc_id] += unpack_token_ids(ids)
    assert list(tokens_by_doc.values()) == expected
    for sequence_id, offset, length in sorted((*row[5:], row[2]) for row in rows):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(
        sequence_lengths.values()
    ) == 128 and sequence_lengths.total() > 0.99 * 128 * len(sequence_lengths)


def test_packs_duplicate_rows_and_null_ids_with_padding(spark):
    def pack_rows(rows: list[tuple]) -> list[tuple]:
        packed_df = assemble_sequences(
            pack_documents(make_df(spark, rows, DOCUMENT_SCHEMA), capacity=8),
            8,
            pad_id=300,
        )
        return [
            (unpack_token_ids(row.ids), row.n_tokens, row.offsets)
            for row in packed_df.collect()
        ]

    assert pack_rows([(7, "a"), (7, "a"), (None, "a")]) == [
        ([64, 1, 64, 1, 64, 1, 300, 300], 6, [0, 2, 4])
    ]
    assert pack_rows([(7, "a"), (7, "a")]) == [([64, 1, 64, 1], 4, [0, 2])]
    assert pack_rows([(7, None)]) == [([1], 1, [0])]
    assert pack_rows([]) == []
