"""Word- and character-level features for a text classifier.

Each word is represented by hashed subwords: the whole word, its prefixes, its suffixes and its character
n-grams. Each feature type yields one input, the maximum positive-class evidence score among its
subwords. This lets a network recognise unseen forms of a stem from few examples.
"""

import string
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.arrays import lengths_to_offsets, string_bytes, slice_text_batches
from lanewise.llm.words import split_words

N_FEATURE_TYPES = 5
WORD_BITS, TRIGRAM_BITS, LEXICON_BITS = 13, 12, 16

_PUNCTUATION = string.punctuation + "«»‘’“”„…¡¿"
_WORD_BATCH_SIZE = 8_192
_SKETCH_BITS = 21
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Vocabulary:
    """The distinct words in a set of texts, lower-cased and stripped of leading and trailing punctuation.

    ``tokens`` holds the id of every word in order; the ids for text ``i`` start at ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        encoded, counts = [], [np.zeros(0, np.int64)]
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            words = split_words(batch["text"])
            raw_words = words.values.cast(pa.string()).dictionary_encode()
            normalised = pc.utf8_trim(
                pc.utf8_lower(raw_words.dictionary), _PUNCTUATION
            ).dictionary_encode()
            encoded.append(normalised.take(raw_words.indices))
            counts.append(words.counts)
        merged = (
            pa.chunked_array(encoded, pa.dictionary(pa.int32(), pa.string()))
            .unify_dictionaries()
            .combine_chunks()
        )
        self.tokens = merged.indices.to_numpy()
        self.offsets = lengths_to_offsets(np.concatenate(counts))
        self._words = merged.dictionary
        self.size = len(merged.dictionary)

    def spellings(self) -> Iterator["Spelling"]:
        """Yield the words in id order, in small batches to limit the memory used by subword hashes."""
        for start in range(0, max(self.size, 1), _WORD_BATCH_SIZE):
            yield Spelling(self._words.slice(start, _WORD_BATCH_SIZE), start)


class Spelling:
    """Subword hashes for a batch of distinct words. ``numbers`` holds their vocabulary ids."""

    def __init__(self, words: pa.Array, first: int):
        self.numbers = np.arange(first, first + len(words))
        data, self.bounds = string_bytes(
            pc.binary_join_element_wise(" ", words, " ", "")
        )
        # Prefix sums give the polynomial hash of any byte range in constant time.
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            data * np.full(len(data), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._scales = np.full(
            len(data), _HASH_BASE_INVERSE, np.uint64
        ).cumprod() * np.uint64(_HASH_BASE**2 % 2**64)

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the subword hashes and per-word offsets for each feature type."""
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        yield self._words(), np.arange(len(self.bounds))
        prefixes = self._sums[1:] - np.repeat(self._sums[starts], lengths)
        yield prefixes * np.repeat(self._scales[starts], lengths), self.bounds
        yield (
            np.repeat(self._sums[self.bounds[1:]], lengths) - self._sums[:-1]
        ) * self._scales, self.bounds
        yield self._grams(4), self.bounds
        yield self._grams(6), self.bounds

    def embedding_slots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word embedding indices, trigram embedding indices and trigram count per word."""
        trigrams = _hash_to_slots(self._grams(3), TRIGRAM_BITS).astype(np.int16)
        return _hash_to_slots(self._words(), WORD_BITS), trigrams, np.diff(self.bounds)

    def _words(self) -> np.ndarray:
        return np.diff(self._sums[self.bounds]) * self._scales[self.bounds[:-1]]

    def _grams(self, length: int) -> np.ndarray:
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        np.minimum(ends, np.arange(length, length + len(ends)), out=ends)
        return (self._sums[ends] - self._sums[:-1]) * self._scales


class Lexicon(NamedTuple):
    """Subword evidence scores in one fixed-size hash table per feature type. Collisions keep the higher score."""

    keys: np.ndarray
    evidence: np.ndarray

    def inputs(self, spelling: Spelling) -> np.ndarray:
        """Return each word's maximum evidence score per feature type."""
        columns = []
        for (hashes, offsets), keys, evidence in zip(
            spelling.parts(), self.keys, self.evidence
        ):
            slots = _hash_to_slots(hashes, LEXICON_BITS)
            hits = np.flatnonzero(keys[slots] == hashes)
            columns.append(
                _strongest_evidence_per_word(
                    evidence[slots[hits]],
                    _word_index_at(hits, offsets),
                    len(spelling.numbers),
                )
            )
        return np.stack(columns, axis=1)


def fit_lexicon(
    vocabulary: Vocabulary, labels: np.ndarray, folds: np.ndarray, n_folds: int
) -> tuple[Lexicon, np.ndarray]:
    """Fit a lexicon on labelled texts and return it with out-of-fold features (fold, word, feature type).

    Training on the out-of-fold features prevents a text's label from leaking into its own inputs.
    """
    counts = _document_frequencies(vocabulary, 2 * folds + labels, 2 * n_folds).reshape(
        n_folds, 2, vocabulary.size
    )
    class_totals = counts.sum(axis=(0, 2)) + 1
    lexicon = Lexicon(
        *(
            np.zeros((N_FEATURE_TYPES, 1 << LEXICON_BITS), dtype)
            for dtype in (np.uint64, np.float32)
        )
    )
    out_of_fold = np.zeros((n_folds, vocabulary.size, N_FEATURE_TYPES), np.float32)
    for feature_type in range(N_FEATURE_TYPES):
        keys, subwords, words = _find_frequent_subwords(
            vocabulary, feature_type, counts[:, 1].sum(axis=0)
        )
        fold_counts = np.array(
            [
                [np.bincount(subwords, row[words], len(keys)) for row in fold]
                for fold in counts
            ]
        )
        total_counts = fold_counts.sum(axis=0)
        for fold in range(n_folds):
            evidence = _evidence(total_counts - fold_counts[fold], class_totals)
            out_of_fold[fold, :, feature_type] = _strongest_evidence_per_word(
                evidence[subwords], words, vocabulary.size
            )
        evidence = _evidence(total_counts * (1 - 1 / n_folds), class_totals)
        order = np.argsort(evidence, kind="stable")
        slots = _hash_to_slots(keys[order], LEXICON_BITS)
        lexicon.keys[feature_type, slots], lexicon.evidence[feature_type, slots] = (
            keys[order],
            evidence[order],
        )
    return lexicon, out_of_fold


def _document_frequencies(
    vocabulary: Vocabulary, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the texts that contain each word, per group."""
    counts = np.zeros((n_groups, vocabulary.size), np.int32)
    for group, (start, end) in zip(groups, pairwise(vocabulary.offsets)):
        counts[group, vocabulary.tokens[start:end]] += 1
    return counts


def _find_frequent_subwords(
    vocabulary: Vocabulary, feature_type: int, positive_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hashes of subwords frequent in positive texts, and each occurrence's subword and word index."""

    def iter_occurrences() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for spelling in vocabulary.spellings():
            hashes, offsets = next(islice(spelling.parts(), feature_type, None))
            yield hashes, np.repeat(spelling.numbers.astype(np.int32), np.diff(offsets))

    sketch = np.zeros(1 << _SKETCH_BITS, np.int32)
    for hashes, words in iter_occurrences():
        np.add.at(
            sketch,
            _hash_to_slots(hashes, _SKETCH_BITS),
            positive_counts[words].astype(np.int32),
        )
    frequent = [
        (hashes[is_frequent], words[is_frequent])
        for hashes, words in iter_occurrences()
        for is_frequent in [sketch[_hash_to_slots(hashes, _SKETCH_BITS)] > 2]
    ]
    hashes, words = map(np.concatenate, zip(*frequent))
    encoded = pa.array(hashes).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), words


def _evidence(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Conservatively estimate each subword's log ratio of positive to negative frequency, floored at 0."""
    negative, positive = counts
    lower_bound = positive - 1.5 * np.sqrt(positive)
    expected = (negative + 1) * class_totals[1] / class_totals[0]
    return np.log(np.maximum(lower_bound / expected, 1)).astype(np.float32)


def _strongest_evidence_per_word(
    evidence: np.ndarray, words: np.ndarray, n_words: int
) -> np.ndarray:
    max_evidence = np.zeros(n_words, np.float32)
    np.maximum.at(max_evidence, words, evidence)
    return max_evidence


def _word_index_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
