"""Helpers for converting embedding columns to NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spark orders NaN above infinity, so one comparison rules out both.
IS_FINITE = "coalesce(forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf')), false)"


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with one row per vector."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // len(vectors))


def group_by_dimension(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield one batch per ``embedding`` dimension, since only vectors of the same dimension are comparable."""
    dimensions = pc.list_value_length(table["embedding"])
    for dimension in pc.unique(dimensions):
        yield pa.concat_batches(
            table.filter(pc.equal(dimensions, dimension)).to_batches()
        )
