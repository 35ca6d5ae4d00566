"""Whitespace tokenization and 64-bit word n-gram hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lanewise.llm.arrays import lengths_to_offsets, splitmix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """A flattened array of words, in which text ``i`` starts at ``offsets[i]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash per word, hashing each distinct word only once."""
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, consistent with ``WORD_PATTERN``. A null text yields no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return Words(
        tokens.filter(non_empty),
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of ``width`` words at each start position, in ``log2(width)`` passes.

    Each pass combines pairs of n-gram hashes to double the span. The final pair may overlap.
    """
    span = 1
    while 2 * span < width:
        hashes = splitmix64(hashes[:-span], seed + span) + hashes[span:]
        span *= 2
    return splitmix64(
        splitmix64(hashes[starts], seed + width) + hashes[starts + width - span], seed
    )
