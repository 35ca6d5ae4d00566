"""Batch tokenization with a cache that avoids re-encoding repeated words."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from lanewise.llm.arrays import list_array, lengths_to_offsets, string_bytes

_SPACE = 0x20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_CLAUSE_PUNCTUATION = b".,"
_CHUNKS_PER_CALL = 256
_MAX_CACHE_BYTES = 20 << 20


class Encoder:
    """A caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across the space before a word, or merges a letter with
    a following comma or full stop. Texts are split into chunks at those boundaries, and most chunks
    are cache hits. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # Disable the BPE word cache: it outlives the model and would leak memory per task in a reused worker.
            self._tokenizer.model._resize_cache(0)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._is_plain = _is_plain(self._tokenizer)
        self._starts_word = np.arange(256) > _SPACE
        self._starts_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False
        # A byte-level vocabulary represents each byte as one character.
        token_strings = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array(
            [len(token_string or "") for token_string in token_strings]
        )
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        if not self._is_plain:
            id_lists = [self._ids(text.as_py()) for text in texts]
            return np.fromiter(chain(*id_lists), np.uint32), lengths_to_offsets(
                list(map(len, id_lists))
            )
        data, text_offsets = string_bytes(texts)
        is_boundary = self._word_cuts(data)
        punctuation_positions = 1 + np.flatnonzero(
            np.isin(data[1:], list(_CLAUSE_PUNCTUATION), kind="sort")
        )
        is_boundary[
            punctuation_positions[_is_letter(data[punctuation_positions - 1])]
        ] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = _to_string_array(data, boundaries).dictionary_encode()
        id_lists = self._ids_of_distinct(chunks.dictionary).take(chunks.indices)
        offsets = id_lists.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return id_lists.flatten().to_numpy(), offsets.astype(np.int64)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == _SPACE)
        is_boundary[spaces[self._starts_word[data[spaces + 1]]]] = True
        return is_boundary

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of_distinct(self, chunks: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        indices = pc.index_in(chunks, self._known)
        cache_misses = chunks.filter(indices.is_null())
        indices = pc.replace_with_mask(
            indices,
            indices.is_null(),
            len(self._known) + np.arange(len(cache_misses), dtype=np.int32),
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ids_of_new(cache_misses)]
        )
        return self._known_ids.take(indices)

    def _ids_of_new(self, chunks: pa.Array) -> pa.ListArray:
        """Encode uncached chunks, concatenating space-prefixed words and splitting their ids by byte length."""
        data, offsets = string_bytes(chunks)
        is_run_start = ~self._word_cuts(data)[offsets] | (
            np.diff(offsets, append=offsets[-1]) < 2
        )
        is_run_start[::_CHUNKS_PER_CALL] = True
        runs = _to_string_array(data, offsets[is_run_start]).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, runs)), np.uint32)
        return list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _is_plain(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(char) is not None for char in ByteLevel.alphabet()
        )
        and not any(
            token.rstrip or set(token.content.encode()) & {_SPACE, *_CLAUSE_PUNCTUATION}
            for token in added_tokens
        )
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
