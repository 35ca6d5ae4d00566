"""Find duplicate fingerprints in a corpus and their positions.

There is a fingerprint for every few words, far too many for one Spark row each. They are instead
shuffled as blocks of packed arrays, partitioned into buckets of bounded size. When the bucket count
exceeds one task's fan-out, the shuffle runs in multiple stages, routing first to a range of buckets.
Duplicates within an input slice are resolved map-side and emit a single representative, which
limits skew: a passage that occurs in every document adds only one entry per slice to its bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
    is_run_start,
    slice_text_batches,
)

TEXT_BYTES_PER_BUCKET = 8 << 20
MIN_BUCKETS = 48
FAN_OUT = 4_096

# Resolved entries omit keys, and blocks that target a single bucket omit bucket ids.
_FIELDS = {
    "buckets": np.uint32,
    "keys": np.uint64,
    "doc_ids": np.int64,
    "places": np.int32,
}
_SHUFFLE_BLOCK_SCHEMA = ", ".join(
    ["address long", *(f"{name} binary" for name in _FIELDS)]
)
_REPRESENTATIVE_MARKER = -1
_TEXT_BYTES_PER_FLUSH = 6 << 20

Entries = dict[str, np.ndarray]


class Fingerprints(NamedTuple):
    """Parallel arrays of each fingerprint's batch row, position, key and routing hash.

    Keys are compared only within the bucket selected by the routing hash, so equal keys must share one.
    If that hash is independent of the key, the false match probability does not grow with the corpus.
    """

    rows: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


def estimate_bucket_count(documents: DataFrame) -> int:
    """Estimate how many buckets are needed for each to fit in a task's memory."""
    text_bytes = documents.selectExpr("sum(octet_length(text))").first()[0] or 0
    return max(MIN_BUCKETS, text_bytes // TEXT_BYTES_PER_BUCKET)


def find_repeated_positions(
    documents: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Fingerprints],
    n_buckets: int,
    max_gap: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_repeated`` and ``runs`` for each document with repeated fingerprints.

    Each run holds the ``first`` and ``last`` of a sequence of repeated positions at most ``max_gap`` apart.
    """
    router = _ShuffleRouter(n_buckets)

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _TEXT_BYTES_PER_FLUSH):
            per_chunk = [
                (chunk["doc_id"].to_numpy(), fingerprint_fn(chunk))
                for chunk in slice_text_batches([batch])
            ]
            columns = zip(*((ids[rows], *rest) for ids, (rows, *rest) in per_chunk))
            doc_ids, positions, keys, routing_hashes = map(np.concatenate, columns)
            is_first, is_repeated = _mark_first_and_repeated(keys)
            yield router.to_documents(
                {"doc_ids": doc_ids[is_repeated], "places": positions[is_repeated]}
            )
            positions[is_repeated] = _REPRESENTATIVE_MARKER
            pending = {
                "keys": keys[is_first],
                "doc_ids": doc_ids[is_first],
                "places": positions[is_first],
            }
            yield router.send(pending, routing_hashes[is_first])

    def find_duplicates(blocks: pa.Table) -> pa.Table:
        pending, resolved = _unpack_entries(blocks)
        is_repeated = _mark_first_and_repeated(pending.pop("keys"))[1] & (
            pending["places"] != _REPRESENTATIVE_MARKER
        )
        merged = {
            name: np.concatenate((resolved[name], pending[name][is_repeated]))
            for name in ("doc_ids", "places")
        }
        return pa.table(router.to_documents(merged))

    def build_runs(blocks: pa.Table) -> pa.Table:
        return _runs(_unpack_entries(blocks)[1], max_gap)

    matched = router.deliver(
        documents.mapInArrow(emit_fingerprints, _SHUFFLE_BLOCK_SCHEMA),
        find_duplicates,
        _SHUFFLE_BLOCK_SCHEMA,
    )
    runs = router.deliver(
        matched,
        build_runs,
        "doc_id long, n_repeated long, runs array<struct<first: int, last: int>>",
    )
    # Avoid small files: a bucket's runs are tiny compared with its input text.
    return runs.repartition(max(1, n_buckets // MIN_BUCKETS))


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes entries to buckets in shuffle stages that each split a bucket range at most ``FAN_OUT`` ways."""

    n_buckets: int

    def _widths(self) -> list[int]:
        """Return the number of buckets per address at each shuffle stage."""
        widths = [-(-self.n_buckets // FAN_OUT)]
        while widths[-1] > 1:
            widths.append(-(-widths[-1] // FAN_OUT))
        return widths

    def send(self, entries: Entries, routing_hashes: np.ndarray) -> pa.RecordBatch:
        return _pack_entries(
            entries | {"buckets": routing_hashes % np.uint64(self.n_buckets)},
            self._widths()[0],
        )

    def to_documents(self, entries: Entries) -> pa.RecordBatch:
        return self.send(entries, splitmix64(entries["doc_ids"]))

    def deliver(
        self, blocks: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        for width, next_width in pairwise(self._widths()):
            # Salt each address into as many groups as it has buckets, to bound the group size.
            salt = F.pmod(F.xxhash64(*_FIELDS), F.lit(width))
            blocks = blocks.groupBy("address", salt).applyInArrow(
                _make_forwarder(next_width), _SHUFFLE_BLOCK_SCHEMA
            )
        return blocks.groupBy("address").applyInArrow(reduce_fn, schema)


def _make_forwarder(width: int) -> Callable[[pa.Table], pa.Table]:
    return lambda blocks: pa.Table.from_batches(
        [_pack_entries(entries, width) for entries in _unpack_entries(blocks)]
    )


def _pack_entries(entries: Entries, width: int) -> pa.RecordBatch:
    addresses = entries["buckets"] // width
    # A stable sort keeps a document's entries together, which compresses well.
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(addresses[order])

    def pack_field(name: str) -> pa.Array:
        if name not in entries or (name == "buckets" and width == 1):
            return pa.nulls(len(offsets) - 1, pa.binary())
        sorted_values = entries[name][order].astype(_FIELDS[name], copy=False)
        return pa.array(
            [sorted_values[start:end].tobytes() for start, end in pairwise(offsets)],
            pa.binary(),
        )

    columns = [
        addresses[order[offsets[:-1]]].astype(np.int64),
        *map(pack_field, _FIELDS),
    ]
    return pa.record_batch(columns, ["address", *_FIELDS])


def _unpack_entries(blocks: pa.Table) -> tuple[Entries, Entries]:
    """Unpack shuffle blocks into entries pending a key match and entries already resolved as duplicates."""
    pending, resolved = (
        {
            name: np.frombuffer(
                b"".join(blocks[name].filter(mask).drop_null().to_pylist()), dtype
            )
            for name, dtype in _FIELDS.items()
        }
        for mask in (blocks["keys"].is_valid(), blocks["keys"].is_null())
    )
    del resolved["keys"]
    return pending, resolved


def _mark_first_and_repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for one occurrence of each key and for all occurrences of repeated keys."""
    order = np.argsort(keys)
    is_start = is_run_start(keys[order])
    is_first = np.empty_like(is_start)
    is_repeated = np.empty_like(is_start)
    is_first[order], is_repeated[order] = is_start, ~(is_start & np.roll(is_start, -1))
    return is_first, is_repeated


def _runs(entries: Entries, max_gap: int) -> pa.Table:
    order = np.lexsort((entries["places"], entries["doc_ids"]))
    doc_ids = entries["doc_ids"][order]
    positions = entries["places"][order]
    is_start = is_run_start(doc_ids) | (np.diff(positions, prepend=0) > max_gap)
    runs = pa.StructArray.from_arrays(
        [positions[is_start], positions[np.roll(is_start, -1)]], ["first", "last"]
    )
    doc_offsets = run_offsets(doc_ids)
    return pa.table(
        {
            "doc_id": doc_ids[doc_offsets[:-1]],
            "n_repeated": np.diff(doc_offsets),
            "runs": list_array(lengths_to_offsets(is_start)[doc_offsets], runs),
        }
    )
