"""Pack tokenised documents into fixed-length sequences using the minimum bin slack heuristic.

A document is split only if it exceeds the sequence length. The resulting pieces are distributed
evenly across pools. Within a pool, each sequence starts with the longest remaining piece, and a
subset-sum search selects the pieces that leave the least unused capacity.
"""

import math
import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.llm.arrays import (
    lengths_to_offsets,
    parent_indices_and_positions,
    slice_text_batches,
)
from lanewise.llm.rows import VALID_UTF8_TEXT
from lanewise.llm.tokens import Encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECES_PER_POOL = 4_096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ENCODE_BATCH_BYTES = 2 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2_048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise, split and pack documents, returning the columns of ``cut_pieces`` and ``place_pieces``."""
    return place_pieces(
        cut_pieces(documents, tokenizer_file, capacity, end_id),
        documents.count(),
        capacity,
    )


def cut_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2_048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the token ``ids`` as little-endian
    32-bit integers. The tokenizer defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR`` and is
    shipped to executors in the task closure.

    Null or empty texts produce only ``end_id``, and long texts are not truncated. Rows with a null
    or duplicate ``doc_id`` are retained, because source mixing repeats rows intentionally.
    Other columns are ignored. Empty input produces empty output.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    docs = documents.selectExpr(
        "CAST(doc_id AS long)", f"{VALID_UTF8_TEXT.format('text')} AS text"
    )
    return docs.mapInArrow(
        partial(
            _tokenise_and_split, path.read_text(encoding="utf-8"), capacity, end_id
        ),
        _PIECE_SCHEMA,
    )


def place_pieces(
    pieces: DataFrame,
    n_documents: int,
    capacity: int = 2_048,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Sequence ids are unique but not consecutive. ``n_documents`` determines the partition count.
    Pieces of equal length are packed in a fixed pseudo-random order, so the result is deterministic.
    """
    pieces = pieces.drop("sequence_id", "offset")
    repartitioned = pieces.repartition(
        max(1, math.ceil(n_documents / pool_pieces))
    ).sortWithinPartitions(F.xxhash64("doc_id", "start"), *pieces.columns)
    output_schema = pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset").schema
    return repartitioned.mapInArrow(
        partial(_place, capacity, pool_pieces), output_schema.toNullable()
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids``, unpadded ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    byte_length_expr = f"IF(bit_count(n_tokens) = 1, n_tokens, {capacity}) * {_TOKEN_ID_DTYPE.itemsize}"
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *named(
                pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
                n_tokens="sum(length)",
            )
        )
        .selectExpr(
            "sequence_id",
            f"rpad({concat_expr}, int({byte_length_expr}), X'{np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()}') AS ids",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def solve_subset_sum(
    length_counts: Counter, lengths: list[int], capacity: int
) -> Counter:
    """Return the piece counts by length that best fill ``capacity`` without exceeding it.

    ``lengths`` lists the lengths in ``length_counts`` in ascending order. Bit s of ``reachable`` is
    set if some subset sums to s. The search tries long pieces first and stops at an exact fit,
    leaving short pieces for later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for idx in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[idx]
        steps.append((length, reachable))
        for _ in range(min(length_counts[length], capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected_counts = Counter()
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            total -= length
            selected_counts[length] += 1
    return selected_counts


def pack_minimum_slack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by minimum bin slack and return each piece's zero-based sequence index and offset."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Pieces must hold from 1 to {capacity} tokens.")
    length_counts = Counter(lengths.tolist())
    available_lengths = sorted(length_counts)
    slot_lengths, slots_per_sequence = [], []
    while available_lengths:
        longest = available_lengths[-1]
        length_counts[longest] -= 1
        pattern = solve_subset_sum(length_counts, available_lengths, capacity - longest)
        length_counts[longest] += 1
        pattern[longest] += 1
        n_repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        slot_lengths += sorted(pattern.elements(), reverse=True) * n_repeats
        slots_per_sequence += [pattern.total()] * n_repeats
        for length, count in pattern.items():
            length_counts[length] -= count * n_repeats
            if not length_counts[length]:
                del available_lengths[bisect_right(available_lengths, length) - 1]
    slot_sequences, slot_positions = parent_indices_and_positions(
        np.array(slots_per_sequence, np.int64)
    )
    slot_offsets = lengths_to_offsets(slot_lengths)[:-1]
    slots = np.empty(len(lengths), np.int64)
    slots[np.argsort(lengths, kind="stable")] = np.argsort(slot_lengths, kind="stable")
    return (
        slot_sequences[slots],
        slot_offsets[slots] - slot_offsets[slots - slot_positions[slots]],
    )


def _tokenise_and_split(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    for batch in slice_text_batches(batches, _ENCODE_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(_TOKEN_ID_DTYPE, copy=False), offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        rows, piece_indices = parent_indices_and_positions(-(-doc_tokens // capacity))
        lengths = np.minimum(doc_tokens[rows] - piece_indices * capacity, capacity)
        byte_offsets = pa.py_buffer(
            lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
        )
        token_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(rows), [None, byte_offsets, pa.py_buffer(ids)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": piece_indices * capacity,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
                "ids": token_bytes.cast(pa.binary()),
            }
        )


def _place(
    capacity: int, pool_pieces: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 32
    for pool in _iter_pools(batches, pool_pieces):
        sequences, offsets = pack_minimum_slack(pool["length"].to_numpy(), capacity)
        packed = pool.append_column("sequence_id", [next_id + sequences]).append_column(
            "offset", [offsets]
        )
        yield from packed.to_batches()
        next_id += int(sequences.max()) + 1


def _iter_pools(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield pools of ``size`` pieces. The last pool includes the remainder, because small pools pack poorly."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= 2 * size:
            table = pa.Table.from_batches(buffer)
            buffer = table.slice(size).to_batches()
            yield table.slice(0, size)
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
