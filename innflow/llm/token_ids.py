"""Encode Arrow batches of text as token ids using a ``tokenizers`` definition."""

import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from innflow.llm.words import counts_to_offsets, slices_by_size

TOKEN_ID_DTYPE = np.dtype("<u4")

# Memory budget per worker process for caching the token ids of previously seen chunks.
CACHE_BYTES = 48 << 20

_BYTES_PER_CALL = 128 << 10

# Byte lookup tables: UTF-8 lead bytes of whitespace, ASCII letters, and visible ASCII characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_VISIBLE = np.isin(np.arange(256), range(0x21, 0x7F))

_SEPARATORS = " \n.,"


def _find_word_boundaries(data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return byte offsets that no byte-level token can span, regardless of context.

    Boundaries occur before a space followed by non-whitespace, on both sides of an isolated
    newline, and between a letter and a period or comma.
    """

    def find_before_non_whitespace(char: str) -> np.ndarray:
        positions = np.flatnonzero(data[:-1] == ord(char))
        return positions[
            ~_IS_WHITESPACE_LEAD_BYTE[data[positions + 1]]
            & ~is_text_start[positions + 1]
        ]

    newlines = find_before_non_whitespace("\n")
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    newlines = newlines[_IS_VISIBLE[data[newlines - 1]]]
    punctuation = punctuation[_IS_LETTER[data[punctuation - 1]]]
    return np.concatenate(
        [find_before_non_whitespace(" "), newlines, newlines + 1, punctuation]
    )


def _respects_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(_SEPARATORS) & set(token["content"])
            for token in definition["added_tokens"]
        )
    )


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class CachingEncoder:
    """Produces the same ids as the tokenizer, caching them for each distinct chunk of text.

    For byte-level tokenizers a chunk is roughly one word. For all others it is an entire text.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = _get_data_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_boundaries(data, is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = split_at_offsets(data, boundaries).dictionary_encode()
        ids, id_offsets = _get_data_and_offsets(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[boundaries.searchsorted(text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, tokenizing any cache misses.

        Cache entries are never evicted, because frequent chunks tend to appear early.
        """
        matches = pc.index_in(self._chunks, chunks)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(chunks)), hit_indices, assume_unique=True
        )
        new_chunks = chunks.take(miss_indices)
        new_ids = self._tokenize(new_chunks)
        ids = pa.concat_arrays([self._ids.filter(matches.is_valid()), *new_ids])
        if self._chunks.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, chunks: pa.Array) -> list[pa.Array]:
        id_batches = []
        for batch_slice in slices_by_size(
            pc.binary_length(chunks).to_numpy(), _BYTES_PER_CALL
        ):
            texts = [
                chunk.decode(errors="replace")
                for chunk in chunks[batch_slice].to_numpy(False)
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
            id_batches.append(
                split_at_offsets(
                    flat_ids, counts_to_offsets(np.fromiter(map(len, ids), np.int64))
                )
            )
        return id_batches


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> CachingEncoder:
    """Return one encoder per worker process so that later tasks reuse its cache."""
    return CachingEncoder(definition)
