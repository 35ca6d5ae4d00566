"""A text classifier that runs a recurrent network over overlapping sliding windows.

Each window contributes a non-negative amount to a text's logit, and only the top k contributions
are summed. A single offensive passage therefore counts in a text of any length, while length alone
does not raise the score. Labels apply to whole texts, so training alternates between selecting
each text's top-k windows and fitting the network to them.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lanewise.llm.arrays import (
    lengths_to_offsets,
    parent_indices_and_positions,
    concat_ranges,
)
from lanewise.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)
from lanewise.llm.spelling import (
    N_FEATURE_TYPES,
    TRIGRAM_BITS,
    WORD_BITS,
    Lexicon,
    Spelling,
    Vocabulary,
    fit_lexicon,
)

_WINDOWS_PER_BATCH = 1_024
_FOLDS = 5


@dataclass(frozen=True)
class Hyperparameters:
    """Network dimensions and training schedule. The window size is twice the stride."""

    stride: int = 16
    strongest: int = 6
    hidden: int = 8
    embedding: int = 4
    passes: int = 2
    steps_per_pass: int = 150
    texts_per_step: int = 32
    learning_rate: float = 0.03
    seed: int = 0


class Windows:
    """Sliding windows over a batch of texts, with every word in exactly two windows."""

    def __init__(self, offsets: np.ndarray, stride: int):
        word_counts = np.diff(offsets)
        self._counts = np.where(word_counts > 0, -(-word_counts // stride) + 1, 0)
        self.texts, positions = parent_indices_and_positions(self._counts)
        self._offsets = offsets
        self._steps = np.arange(2 * stride)[:, None]
        self._starts = offsets[self.texts] + (positions - 1) * stride

    def words(self, window_ids: np.ndarray | slice, tokens: np.ndarray) -> np.ndarray:
        """Return the given windows' tokens with shape (step, window), padded with -1 outside each text."""
        positions = self._starts[window_ids] + self._steps
        text_ids = self.texts[window_ids]
        in_bounds = (positions >= self._offsets[text_ids]) & (
            positions < self._offsets[text_ids + 1]
        )
        return np.where(in_bounds, tokens.take(positions, mode="clip"), -1)

    def rated(
        self, score_fn: Callable[[np.ndarray], np.ndarray], tokens: np.ndarray
    ) -> np.ndarray:
        """Score every window by applying ``score_fn`` to its tokens, in batches of bounded size."""
        scores = np.empty(len(self.texts), np.float32)
        for start in range(0, len(scores), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            scores[batch] = score_fn(self.words(batch, tokens))
        return scores

    def logits(
        self, weights: Weights, vectors: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Compute the network's logit for every window, given an input vector per token ID."""
        padded = np.concatenate(
            (vectors, np.zeros((1, vectors.shape[1]), vectors.dtype))
        )
        return self.rated(
            lambda ids: forward(weights, padded.take(ids, axis=0).mT, ids >= 0)[0],
            tokens,
        )

    def strongest(self, logits: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each text's top ``k`` windows by logit, padded with -1 if it has fewer."""
        order = np.lexsort((-logits, self.texts))
        ranks = np.arange(k)
        positions = np.where(
            ranks < self._counts[:, None],
            lengths_to_offsets(self._counts)[:-1, None] + ranks,
            -1,
        )
        return np.append(order, -1)[positions]


class WindowModel(NamedTuple):
    """A fitted classifier. Its size (about 4 MB) is fixed by its hyperparameters."""

    design: Hyperparameters
    lexicon: Lexicon
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each text."""
        vocabulary = Vocabulary(texts)
        windows = Windows(vocabulary.offsets, self.design.stride)
        vectors = np.concatenate(list(map(self._vectors, vocabulary.spellings())))
        logits = windows.logits(self.weights, vectors, vocabulary.tokens)
        top_logits = np.append(logits, -np.inf)[
            windows.strongest(logits, self.design.strongest)
        ]
        return _text_scores(self.weights, top_logits)

    def _vectors(self, spelling: Spelling) -> np.ndarray:
        embeddings = _Embedding([spelling]).of(
            np.arange(len(spelling.numbers)), self.weights
        )
        return np.hstack((self.lexicon.inputs(spelling), embeddings))


def fit_window_model(
    texts: pa.Array,
    labels: np.ndarray,
    positive_rate: float,
    design: Hyperparameters = Hyperparameters(),
) -> WindowModel:
    """Fit a classifier to texts labelled 0 or 1, where ``positive_rate`` is the corpus prior for label 1.

    If either class has no text containing words, the model predicts that prior for every text.
    """
    rng = np.random.default_rng(design.seed)
    weights = init_weights(
        N_FEATURE_TYPES + 2 * design.embedding, design.hidden, rng
    ) | {
        "word": np.zeros((1 << WORD_BITS, design.embedding), np.float32),
        "trigram": np.zeros((1 << TRIGRAM_BITS, design.embedding), np.float32),
        "text_bias": np.full(1, -5, np.float32),
    }
    training_set = _TrainingSet(texts, labels, design)
    if all(map(len, training_set.classes)):
        training_set.train(weights, positive_rate, rng)
    else:
        prior = np.clip(positive_rate, 1e-3, 1 - 1e-3)
        weights["output_bias"][:], weights["text_bias"][:] = -np.inf, np.log(
            prior / (1 - prior)
        )
    return WindowModel(design, training_set.lexicon, weights)


def _text_scores(weights: Weights, top_logits: np.ndarray) -> np.ndarray:
    return sigmoid(
        weights["text_bias"] + np.logaddexp(0, top_logits).sum(axis=1, dtype=np.float64)
    )


class _Embedding:
    """A learned word embedding concatenated with the mean of the word's character trigram embeddings."""

    def __init__(self, spellings: Iterable[Spelling]):
        slots = zip(*(spelling.embedding_slots() for spelling in spellings))
        self._word_slots, self._trigram_slots, lengths = map(np.concatenate, slots)
        self._bounds = lengths_to_offsets(lengths)

    def _trigrams(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._bounds[word_ids + 1] - self._bounds[word_ids]
        return (
            self._trigram_slots[concat_ranges(self._bounds[word_ids], lengths)],
            lengths,
        )

    def of(self, word_ids: np.ndarray, weights: Weights) -> np.ndarray:
        slots, lengths = self._trigrams(word_ids)
        starts = lengths_to_offsets(lengths)[:-1]
        means = [
            np.add.reduceat(column.take(slots), starts) / lengths
            for column in weights["trigram"].T
        ]
        return np.column_stack(
            (weights["word"][self._word_slots[word_ids]], *means)
        ).astype(np.float32)

    def gradients(self, word_ids: np.ndarray, d_vectors: np.ndarray) -> Weights:
        slots, lengths = self._trigrams(word_ids)
        d_word, d_mean = np.hsplit(d_vectors, 2)
        return {
            "word": _sum_rows_by_index(
                self._word_slots[word_ids], d_word, 1 << WORD_BITS
            ),
            "trigram": _sum_rows_by_index(
                slots,
                np.repeat(d_mean / lengths[:, None], lengths, axis=0),
                1 << TRIGRAM_BITS,
            ),
        }


class _TrainingSet:
    """Labelled texts whose tokens encode (fold, word) pairs, since lexicon features differ by fold."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, design: Hyperparameters):
        vocabulary = Vocabulary(texts)
        word_counts = np.diff(vocabulary.offsets)
        folds = np.arange(len(labels)) % _FOLDS
        self.lexicon, features = fit_lexicon(vocabulary, labels, folds, _FOLDS)
        encoded = pa.array(
            np.repeat(folds, word_counts) * vocabulary.size + vocabulary.tokens
        ).dictionary_encode()
        self._tokens = encoded.indices.to_numpy()
        token_folds, self._words = np.divmod(
            encoded.dictionary.to_numpy(), vocabulary.size
        )
        self._evidence = features[token_folds, self._words]
        self._embedding = _Embedding(vocabulary.spellings())
        self._windows = Windows(vocabulary.offsets, design.stride)
        self._design = design
        self.classes = [
            np.flatnonzero((labels == label) & (word_counts > 0)) for label in (0, 1)
        ]

    def train(
        self, weights: Weights, positive_rate: float, rng: np.random.Generator
    ) -> None:
        # Embeddings would overfit a small class, so scale their learning rate with the minority class size.
        minority_size = min(map(len, self.classes))
        lr_multipliers = dict.fromkeys(
            ("word", "trigram"), 0.2 * minority_size / (minority_size + 1_000)
        )
        design = self._design
        optimiser = Adam(weights, lr_multipliers)
        n_per_class = design.texts_per_step // 2
        labels = np.repeat((0, 1), n_per_class)
        sample_weights = (
            np.where(labels, positive_rate, 1 - positive_rate) / n_per_class
        )
        lr_schedule = np.linspace(
            design.learning_rate,
            0,
            design.passes * design.steps_per_pass,
            endpoint=False,
        )
        for pass_index, pass_lrs in enumerate(np.split(lr_schedule, design.passes)):
            top_windows = self._windows.strongest(
                self._logits(weights) if pass_index else self._peak_evidence(),
                design.strongest,
            )
            for lr in pass_lrs:
                text_ids = np.concatenate(
                    [rng.choice(indices, n_per_class) for indices in self.classes]
                )
                optimiser.step(
                    self._gradients(
                        weights, top_windows[text_ids], labels, sample_weights
                    ),
                    float(lr),
                )

    def _vectors(self, token_ids: np.ndarray, weights: Weights) -> np.ndarray:
        return np.hstack(
            (
                self._evidence[token_ids],
                self._embedding.of(self._words[token_ids], weights),
            )
        )

    def _logits(self, weights: Weights) -> np.ndarray:
        vectors = [
            self._vectors(batch, weights)
            for batch in np.array_split(np.arange(len(self._words)), 32)
        ]
        return self._windows.logits(weights, np.concatenate(vectors), self._tokens)

    def _peak_evidence(self) -> np.ndarray:
        token_scores = np.append(self._evidence.sum(axis=1), 0)
        return self._windows.rated(
            lambda ids: token_scores[ids].max(axis=0), self._tokens
        )

    def _gradients(
        self,
        weights: Weights,
        windows: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> Weights:
        """Compute the weighted cross-entropy gradients for a batch, given each text's top-k windows."""
        tokens = self._windows.words(windows[windows >= 0], self._tokens)
        mask = tokens >= 0
        token_ids, inverse = np.unique(tokens[mask], return_inverse=True)
        inputs = np.zeros((*tokens.shape, weights["input"].shape[2]), np.float32)
        inputs[mask] = self._vectors(token_ids, weights)[inverse]
        top_logits = np.full(windows.shape, -np.inf, np.float32)
        top_logits[windows >= 0], cache = forward(
            weights, inputs.mT, mask, training=True
        )
        d_text_logits = (
            sample_weights * (_text_scores(weights, top_logits) - labels)
        ).astype(np.float32)
        gradients, d_inputs = backward(
            weights, cache, (d_text_logits[:, None] * sigmoid(top_logits))[windows >= 0]
        )
        d_embeddings = _sum_rows_by_index(
            inverse, d_inputs.mT[mask][:, N_FEATURE_TYPES:], len(token_ids)
        )
        gradients |= self._embedding.gradients(self._words[token_ids], d_embeddings)
        return gradients | {"text_bias": d_text_logits.sum(keepdims=True)}


def _sum_rows_by_index(
    indices: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(indices, column, n_groups) for column in rows.T]
    ).astype(np.float32)
