"""Removal of passages that occur more than once in a corpus.

1. Every window of consecutive words gets a Rabin-Karp hash, and the hashes are counted.
2. The windows whose hash repeats are counted again by an independent digest of their text, and
   those that stand alone there are cleared. The first count can therefore do with short hashes.
3. A document's repeated windows are merged into maximal intervals, which are cut out.

There are about as many windows as words, too many for a row each. They travel in blocks to the
task that counts their range of hashes, at about six bytes a window. A batch sends a hash at most
twice, so a passage that stands in every document does not swell the range that it falls into.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from innflow.functions.columns import record
from innflow.llm.block_shuffle import BLOCKS, BlockShuffle, ShuffleRecords
from innflow.llm.expressions import let
from innflow.llm.rows import ROW_KEY_COLUMNS, row_key, text_or_empty
from innflow.llm.words import (
    WordBatch,
    enumerate_groups,
    hash_strings,
    rebatch_by_size,
    word_count,
)
from innflow.tasks import map_batches

WINDOW_WORDS = 35

# One range of hashes is counted per this much text: some two million windows of prose.
TEXT_BYTES_PER_RANGE = 12 << 20

# Within such a range one window in 2,000 shares its hash by chance. That any of these also shares
# its digest has a chance of one in ten million for 100 TB of text.
_HASH_BYTES = 4
_DIGEST_BYTES = 10

_BASE = 0x9E3779B97F4A7C15


def rabin_karp_hashes(symbols: np.ndarray, window: int) -> np.ndarray:
    """The polynomial hash modulo 2**64 of each run of ``window`` symbols, from prefix sums."""
    if len(symbols) < window:
        return np.empty(0, np.uint64)
    powers, inverses = (
        np.cumprod(np.full(len(symbols), factor, np.uint64))
        for factor in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * inverses)])
    return (sums[window:] - sums[:-window]) * powers[window - 1 :]


def _shuffle_by_document(places: np.ndarray, shuffle: BlockShuffle) -> pa.Table:
    lots = places[:, 0].view(np.uint64) * np.uint64(_BASE) >> 32
    return shuffle.send(
        lots, ShuffleRecords(places, np.empty((len(places), 0), np.uint8))
    )


def _factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Number the distinct rows of bytes from 0, in the order in which they first occur."""
    count, width = keys.shape
    array = pa.Array.from_buffers(
        pa.binary(width), count, [None, pa.py_buffer(keys.tobytes())]
    )
    return array.dictionary_encode().indices.to_numpy()


def _partition_windows_by_hash(
    hashes: np.ndarray,
    windows: ShuffleRecords,
    shuffle: BlockShuffle,
    send_surplus: bool,
) -> Iterator[pa.RecordBatch]:
    """Deal one batch's windows to the ranges of their hashes.

    A key's first and last window suffice to show that it repeats. The surplus between them, if it
    is wanted, travels without its key to a range that depends on its document.
    """
    if not len(hashes):
        return
    places, keys = windows
    numbers = _factorize_keys(np.hstack([hashes[:, None].view(np.uint8), keys]))
    decisive = np.diff(np.maximum.accumulate(numbers), prepend=-1) > 0
    lasts = np.flatnonzero(decisive)
    np.maximum.at(lasts, numbers, np.arange(len(numbers)))
    decisive[lasts] = True
    yield from shuffle.send(
        hashes[decisive], ShuffleRecords(places[decisive], keys[decisive])
    ).to_batches()
    if send_surplus:
        yield from _shuffle_by_document(places[~decisive], shuffle).to_batches()


def _build_candidate_blocks(
    batches: Iterable[pa.RecordBatch], window: int, shuffle: BlockShuffle
) -> Iterator[pa.RecordBatch]:
    """Every window as ``(row_id, start)``, under the high bytes of its rolling hash."""
    for batch in rebatch_by_size(batches):
        words = WordBatch(batch["text"])
        distinct, codes = words.encoded()
        row, start = enumerate_groups(np.maximum(words.counts - window + 1, 0))
        hashes = rabin_karp_hashes(hash_strings(distinct)[codes], window)[
            words.offsets[row] + start
        ]
        keys = (
            hashes.astype("<u8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)[:, -_HASH_BYTES:]
        )
        places = np.column_stack([batch["row_id"].to_numpy()[row], start])
        yield from _partition_windows_by_hash(
            hashes, ShuffleRecords(places, keys), shuffle, send_surplus=True
        )


def _build_verification_blocks(
    batches: Iterable[pa.RecordBatch], window: int, shuffle: BlockShuffle
) -> Iterator[pa.RecordBatch]:
    """The windows at ``starts`` as ``(row_id, row_digest, start)``, under their text's digest."""
    for batch in rebatch_by_size(batches):
        words = WordBatch(batch["text"])
        row, _ = enumerate_groups(
            batch["starts"].value_lengths().fill_null(0).to_numpy()
        )
        start = batch["starts"].flatten().to_numpy()
        # Rows that share an id were screened together, so a start may belong to a longer text.
        inside = start + window <= words.counts[row]
        row, start = row[inside], start[inside]
        first = words.offsets[row] + start
        digests = np.fromiter(
            map(xxh3_128_digest, words.runs(first, first + window)), "S16"
        )
        hashes = digests.view("<u8")[::2].copy()
        keys = digests.view(np.uint8).reshape(-1, 16)[:, -_DIGEST_BYTES:]
        places = np.column_stack(
            [*(batch[name].to_numpy()[row] for name in ROW_KEY_COLUMNS), start]
        )
        yield from _partition_windows_by_hash(
            hashes, ShuffleRecords(places, keys), shuffle, send_surplus=False
        )


def _find_window_runs(
    blocks: DataFrame, shuffle: BlockShuffle, owner: list[str], repeating: bool
) -> DataFrame:
    """Per ``owner``, the windows whose key repeats, or does not, in runs of consecutive starts."""

    def wanted(windows: ShuffleRecords) -> np.ndarray:
        if not windows.keys.size:
            return windows.numbers
        numbers = _factorize_keys(windows.keys)
        return windows.numbers[(np.bincount(numbers)[numbers] > 1) == repeating]

    def count_keys(arrived: list[ShuffleRecords]) -> pa.Table:
        return _shuffle_by_document(
            np.concatenate([wanted(it) for it in arrived]), shuffle
        )

    def gather_runs(arrived: list[ShuffleRecords]) -> pa.Table:
        [(places, _)] = arrived
        places = places[np.lexsort(places.T[::-1])]
        owners, starts = places[:, :-1], places[:, -1]
        new_owner = np.append(True, (owners[1:] != owners[:-1]).any(axis=1))
        new_run = new_owner | (np.diff(starts, prepend=0) > 1)
        offsets = np.flatnonzero(np.append(new_owner[new_run], True))
        ends = starts[new_run], starts[np.roll(new_run, -1)]
        runs = [pa.ListArray.from_arrays(offsets, it) for it in ends]
        return pa.table([*owners[new_owner].T, *runs], [*owner, "firsts", "lasts"])

    schema = (
        "".join(f"{name} bigint, " for name in owner)
        + "firsts array<long>, lasts array<long>"
    )
    return shuffle.receive(
        shuffle.receive(blocks, count_keys, BLOCKS), gather_runs, schema
    )


def _expand_run_starts() -> Column:
    """The ascending starts that the runs from ``firsts`` to ``lasts`` stand for."""
    return F.flatten(
        F.zip_with("firsts", "lasts", lambda first, last: F.sequence(first, last))
    )


def _merge_windows(starts: Column, window: int) -> Column:
    """The maximal intervals that the windows at ascending ``starts`` cover."""

    def is_edge(start: Column, neighbour: Column) -> Column:
        return F.coalesce(F.abs(F.get(starts, neighbour) - start) > window, F.lit(True))

    return F.zip_with(
        F.filter(starts, lambda start, at: is_edge(start, at - 1)),
        F.filter(starts, lambda start, at: is_edge(start, at + 1)),
        lambda first, last: record(start=first, end=last + window),
    )


def _remove_intervals(marked: DataFrame) -> DataFrame:
    """Remove the words in the ``removed`` intervals, each with the white space that follows it."""
    removed = F.col("removed")
    text = F.col("text")
    words = F.col("words")
    touched = F.size(removed) > 0
    kept = F.zip_with(
        F.array_prepend(removed["end"], F.lit(0).cast("bigint")),
        F.array_append(removed["start"], F.size(words).cast("bigint")),
        lambda start, end: F.array_join(F.slice(words, start + 1, end - start), ""),
    )
    indent = F.regexp_extract(text, r"^\s*", 0)
    spaced_words = F.when(touched, F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0))
    n_removed = F.aggregate(
        removed,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return marked.withColumn("words", spaced_words).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        "removed",
        F.when(touched, F.concat_ws("", indent, kept)).otherwise(text).alias("text"),
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, removed, text)`` for every row.

    A word goes if it lies in a run of ``window`` words that also starts anywhere else in the
    input, the same document included; no occurrence is spared. ``removed`` lists the maximal
    intervals of word indexes (from 0, end excluded), and ``text`` is the rest in its own layout.

    A null text counts as empty, a text shorter than a window stays, and a long one is searched
    whole. Repeated rows repeat each other's passages. Rows with a null or shared id are judged
    by their own text like any other. Further columns are ignored.
    """
    texts = docs.select("doc_id", *row_key(), text_or_empty())
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    shuffle = BlockShuffle(max(math.ceil(text_bytes / TEXT_BYTES_PER_RANGE), cores))

    screen = partial(_build_candidate_blocks, window=window, shuffle=shuffle)
    hashed = map_batches(texts.select("row_id", "text"), screen, BLOCKS)
    suspects = _find_window_runs(hashed, shuffle, ["row_id"], repeating=True)

    # Both uses of this join read all its rows and columns, so that they share its shuffles.
    suspected = texts.join(suspects.hint("shuffle_hash"), "row_id", "left")
    suspected = suspected.withColumn("starts", _expand_run_starts())
    needed_text = F.when(F.col("starts").isNotNull(), F.col("text")).otherwise("")
    confirm = partial(_build_verification_blocks, window=window, shuffle=shuffle)
    digested = map_batches(suspected.withColumn("text", needed_text), confirm, BLOCKS)
    cleared = (
        _find_window_runs(digested, shuffle, ROW_KEY_COLUMNS, repeating=False)
        .groupBy("row_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("row_digest", _expand_run_starts()))
            ).alias("cleared")
        )
    )

    own = F.filter("starts", lambda start: start + window <= F.col("n_words"))
    repeated = F.array_except(
        own, F.coalesce(F.try_element_at("cleared", "row_digest"), F.array())
    )
    removed = let(repeated, lambda starts: _merge_windows(starts, window))
    return _remove_intervals(
        suspected.join(cleared.hint("shuffle_hash"), "row_id", "left")
        .withColumn("n_words", word_count(F.col("text")))
        .withColumn("removed", F.coalesce(removed, F.array()))
    )
