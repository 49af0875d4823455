"""Split text into words on ASCII whitespace, in column expressions and in Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at once. Intermediate arrays use about 20 times as much memory.
BATCH_BYTES = 4 << 20

_RUNS_PER_BATCH = 1 << 16
_ROWS_PER_SEGMENT = 10_000


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the first item, is below ``limit``."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        )
        yield from (
            slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``text`` each, keeping every text intact."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def deterministic_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield ``text`` in arrays of about ``target_bytes``, independent of input batch boundaries.

    Each segment of ``_ROWS_PER_SEGMENT`` rows is split the same way as in ``rebatch_by_size``,
    without buffering the whole segment in memory.
    """

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.Array]]:
        rows_seen = segment_bytes = 0
        for batch in batches:
            texts = batch["text"]
            while len(texts):
                segment, row_offset = divmod(rows_seen, _ROWS_PER_SEGMENT)
                chunk = texts[: _ROWS_PER_SEGMENT - row_offset]
                texts = texts[_ROWS_PER_SEGMENT - row_offset :]
                ends = counts_to_offsets(pc.binary_length(chunk).to_numpy())[1:] + (
                    segment_bytes if row_offset else 0
                )
                groups = np.unique(
                    ends // target_bytes, return_index=True, return_counts=True
                )
                for group, start, count in zip(*groups, strict=True):
                    yield (segment, group), chunk.slice(start, count)
                rows_seen = rows_seen + len(chunk)
                segment_bytes = ends[-1]

    for _, keyed_slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_arrays([texts for _, texts in keyed_slices])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group id and index within its group, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


class WordBatch:
    """The words of a batch of non-null texts, flattened into a single array."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.flat = word_lists.flatten()
        self.counts = word_lists.value_lengths().fill_null(0).to_numpy()
        self.offsets = counts_to_offsets(self.counts)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, end)`` range as space-separated UTF-8 bytes."""
        word_list = pa.ListArray.from_arrays(
            [0, len(self.flat)], self.flat.cast(pa.binary())
        )
        joined = pc.binary_join(word_list, b" ")[0].as_py()
        byte_offsets = counts_to_offsets(pc.binary_length(self.flat).to_numpy() + 1)

        def extract_batch(batch_start: int) -> list[bytes]:
            batch = slice(batch_start, batch_start + _RUNS_PER_BATCH)
            spans = zip(
                byte_offsets[starts[batch]].tolist(),
                (byte_offsets[ends[batch]] - 1).tolist(),
                strict=True,
            )
            return [joined[start:stop] for start, stop in spans]

        return chain.from_iterable(
            map(extract_batch, range(0, len(starts), _RUNS_PER_BATCH))
        )
