"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV)
word is scored by the mean over its known n-grams of the highest order that has a match. A language
that lacks a known feature gets a floor score below every possible frequency. The predicted language
is the one with the highest total score.

The model consists of the materialized counts of every word and n-gram. Only the most frequent words
are broadcast, and rarer ones are looked up with a join. The n-grams are broadcast if the table is
small enough, and joined otherwise. A ``gain`` is a log frequency relative to the floor, stored in
fixed point so that the sums do not depend on the lookup strategy or the partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innflow.llm.frequencies import select_most_frequent
from innflow.llm.words import (
    BATCH_BYTES,
    WordBatch,
    enumerate_groups,
    hash_strings,
    counts_to_offsets,
    rebatch_by_size,
)
from innflow.operators.sizing import collect_config, prepare_for_skew_join
from innflow.tasks import map_batches
from innflow.workspace import materialize_as_parquet

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 5

# Limits on broadcast (feature, language) entries, at 24 bytes each. They do not affect results.
MAX_HEAD_WORDS = 1 << 18
MAX_BROADCAST_NGRAMS = 1 << 21

# Log10 penalty for a feature missing from a language, relative to a feature seen once.
_PENALTY = 0.7
_FIXED_POINT_SCALE = 1 << 16

_WHOLE_WORD_ORDER = 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _letters_only_text() -> Column:
    """Replace everything but letters and marks with spaces. Text with no letters becomes empty."""
    text = F.col("text")
    cleaned = F.regexp_replace(text, r"[^\p{L}\p{M} ]+", " ")
    return F.when(text.rlike(r"\p{L}"), cleaned).otherwise("").alias("text")


def _hash_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram. Words are space-padded if ``order`` > 1."""
    padding = " " * (order > 1)
    padded = (
        padding + (padding * 2).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    word_idx, char_idx = enumerate_groups(lengths)
    starts = np.flatnonzero(char_idx + order <= lengths[word_idx])
    hashes = np.full(len(starts), order << 32, np.uint64)
    for offset in range(order):
        hashes = (hashes + code_points[starts + offset]) * _HASH_MULTIPLIER
    return word_idx[starts], hashes.view(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = WordBatch(pc.utf8_lower(batch["text"]))
        labelled = pa.table(
            {"lang": np.repeat(batch["lang"], words.counts), "word": words.flat}
        )
        grouped = labelled.group_by(["lang", "word"], use_threads=False)
        yield from grouped.aggregate([([], "count_all")]).to_batches()


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for order in range(1, longest + 1):
            word_idx, hashes = _hash_ngrams(batch["word"], order)
            ngrams = pa.table(batch.select(["lang", "count"]).take(word_idx))
            ngrams = ngrams.append_column("gram", pa.array(hashes))
            sums = ngrams.group_by(["lang", "gram"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from sums.append_column(
                "order", pa.repeat(order, len(sums))
            ).to_batches()


def _extract_ngrams(
    batches: Iterable[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, BATCH_BYTES // 4):
        words = WordBatch(batch["text"])
        text_idx, positions = enumerate_groups(words.counts)
        for order in range(1, longest + 1):
            word_idx, hashes = _hash_ngrams(words.flat, order)
            columns = (
                batch["row"].take(text_idx[word_idx]),
                positions[word_idx],
                pa.repeat(order, len(word_idx)),
                hashes,
            )
            yield pa.record_batch(list(columns), ["row", "place", "order", "gram"])


@dataclass(frozen=True)
class _GainTable:
    """In-memory gain lookup table, sorted by feature. Each feature includes all its languages."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    n_languages: int

    @classmethod
    def of(cls, features: np.ndarray, entries: pa.Table, n_languages: int) -> Self:
        order = np.argsort(features)
        languages, gains = (
            entries[name].to_numpy()[order] for name in ("lang", "gain")
        )
        return cls(features[order], languages, gains, n_languages)

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        distinct, starts, counts = np.unique(
            self.features, return_index=True, return_counts=True
        )
        return pd.Index(distinct), starts, counts

    def means(
        self, word_idx: np.ndarray, features: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return a word-by-language matrix of mean gains; zeros for words with no known feature."""
        index, starts, counts = self._index
        matches = index.get_indexer(features)
        word_idx = word_idx[matches >= 0]
        matches = matches[matches >= 0]
        match_idx, offset = enumerate_groups(counts[matches])
        entry_idx = starts[matches][match_idx] + offset
        sums = np.zeros((n_words, self.n_languages), np.int64)
        flat_idx = word_idx[match_idx] * self.n_languages + self.languages[entry_idx]
        np.add.at(sums.ravel(), flat_idx, self.gains[entry_idx])
        return sums // np.maximum(np.bincount(word_idx, minlength=n_words), 1)[:, None]


def _sum_gains_per_text(
    words: WordBatch, codes: np.ndarray, gains: np.ndarray
) -> pa.Array:
    """Return each text's gain sums by language. ``gains`` has one row per distinct word."""
    text_idx, _ = enumerate_groups(words.counts)
    sums = np.column_stack(
        [np.bincount(text_idx, col[codes], len(words.counts)) for col in gains.T]
    )
    offsets = np.arange(len(sums) + 1) * gains.shape[1]
    return pa.ListArray.from_arrays(offsets, sums.astype(np.int64).ravel())


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained model with the ``gain`` of each ``word`` and ``gram`` in every ``lang`` that has it.

    ``lang`` is an index into ``languages``, which is sorted by training text count, descending.
    """

    languages: list[str]
    longest_gram: int
    words: DataFrame
    grams: DataFrame

    def identify(
        self,
        docs: DataFrame,
        head_words: int = MAX_HEAD_WORDS,
        broadcast_grams: int = MAX_BROADCAST_NGRAMS,
    ) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for every row, based only on its full text.

        ``score`` is a confidence from 0 to 1. Texts that are null or have no letters get ``und``
        with score 0, as do all texts if the model is empty. Ties go to the language with the most
        training texts. Ids and duplicate rows do not affect predictions. Extra columns are ignored.
        """
        texts = docs.select(F.col("doc_id").cast("bigint"), _letters_only_text())
        if not self.languages:
            defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            return texts.select("doc_id").withColumns(defaults)

        scored = self._score_common_words(texts, head_words)
        oov_words = F.array_join(
            F.collect_list(F.when(F.isnull("lang"), F.col("word"))), " "
        )
        rare_words = materialize_as_parquet(
            scored.select("row", F.explode("rare").alias("word"))
            .join(self.words.hint("shuffle_hash"), "word", "left")
            .groupBy("row", "lang")
            .agg(F.sum("gain").alias("gain"), oov_words.alias("text")),
            "language-rare-words",
        )
        oov_texts = rare_words.where(F.isnull("lang")).select("row", "text")
        can_broadcast = self.grams.count() <= broadcast_grams
        backoff_gains = (
            self._back_off_in_tasks(oov_texts)
            if can_broadcast
            else self._back_off_by_join(oov_texts)
        )
        rare_gains = rare_words.where(F.isnotnull("lang")).select("row", "lang", "gain")
        return self._verdicts(scored, rare_gains.union(backoff_gains))

    @property
    def _batch_bytes(self) -> int:
        return BATCH_BYTES // (1 + len(self.languages) // 16)

    def _head(self, limit: int) -> _GainTable:
        """Collect up to ``limit`` entries for the most frequent words, in all their languages."""
        top_keys = select_most_frequent(self.words, "count", limit).select(
            F.xxhash64("word").alias("key")
        )
        entries = self.words.join(
            F.broadcast(top_keys), F.xxhash64("word") == F.col("key"), "semi"
        )
        entries = entries.withColumn(
            "peak", F.max("count").over(Window.partitionBy("word"))
        )
        head = select_most_frequent(entries, "peak", limit)

        def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = hash_strings(batch["word"]).view(np.int64)
                yield batch.set_column(0, "key", pa.array(keys))

        schema = "key bigint, lang bigint, gain bigint"
        table = map_batches(
            head.select("word", "lang", "gain"), hash_words, schema
        ).toArrow()
        return _GainTable.of(table["key"].to_numpy(), table, len(self.languages))

    def _score_common_words(self, texts: DataFrame, head_words: int) -> DataFrame:
        """Return each text's common-word ``sums``, unscored ``rare`` words and unique ``row`` id."""
        head_bc = texts.sparkSession.sparkContext.broadcast(self._head(head_words))
        batch_bytes = self._batch_bytes

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, batch_bytes):
                words = WordBatch(pc.utf8_lower(batch["text"]))
                distinct, codes = words.encoded()
                keys = hash_strings(distinct).view(np.int64)
                gains = head_bc.value.means(np.arange(len(keys)), keys, len(keys))
                is_rare = ~gains.any(axis=1)[codes]
                rare_offsets = counts_to_offsets(is_rare)[words.offsets]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_words": words.counts.astype(np.int64),
                        "sums": _sum_gains_per_text(words, codes, gains),
                        "rare": pa.ListArray.from_arrays(
                            rare_offsets, distinct.take(codes[is_rare])
                        ),
                    }
                )

        schema = "doc_id bigint, n_words bigint, sums array<bigint>, rare array<string>"
        scored = map_batches(texts, score_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
        return materialize_as_parquet(scored, "language-sums")

    def _back_off_in_tasks(self, oov_texts: DataFrame) -> DataFrame:
        """Return ``(row, lang, gain)`` for OOV words, using a broadcast n-gram table."""
        table = self.grams.select("gram", "lang", "gain").toArrow()
        gain_table = _GainTable.of(table["gram"].to_numpy(), table, len(self.languages))
        ngrams_bc = oov_texts.sparkSession.sparkContext.broadcast(gain_table)
        batch_bytes = self._batch_bytes
        longest = self.longest_gram

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, batch_bytes):
                words = WordBatch(batch["text"])
                distinct, codes = words.encoded()
                gains = np.zeros((len(distinct), ngrams_bc.value.n_languages), np.int64)
                for order in range(longest, 0, -1):
                    pending = np.flatnonzero(~gains.any(axis=1))
                    word_idx, hashes = _hash_ngrams(distinct.take(pending), order)
                    gains[pending] = ngrams_bc.value.means(
                        word_idx, hashes, len(pending)
                    )
                sums = _sum_gains_per_text(words, codes, gains)
                yield pa.record_batch({"row": batch["row"], "sums": sums})

        sums = map_batches(oov_texts, score_batches, "row bigint, sums array<bigint>")
        return sums.select("row", F.posexplode("sums").alias("lang", "gain")).where(
            "gain > 0"
        )

    def _back_off_by_join(self, oov_texts: DataFrame) -> DataFrame:
        """Compute the same gains with a join, at any scale. Spark splits skewed partitions."""
        is_first_lang = F.col("lang") == F.min("lang").over(Window.partitionBy("gram"))
        entries = self.grams.select(
            "gram", "lang", "gain", is_first_lang.alias("counts_once")
        )
        extract_fn = partial(_extract_ngrams, longest=self.longest_gram)
        word_window = Window.partitionBy("row", "place")
        mean_gain = F.call_function(
            "div", F.col("gain"), F.sum("known").over(word_window)
        )
        return (
            map_batches(
                oov_texts,
                extract_fn,
                "row bigint, place bigint, order bigint, gram bigint",
            )
            .join(prepare_for_skew_join(entries), "gram")
            .groupBy("row", "place", "order", "lang")
            .agg(F.sum("gain").alias("gain"), F.count_if("counts_once").alias("known"))
            .withColumn("longest", F.max("order").over(word_window))
            .where(F.col("order") == F.col("longest"))
            .select("row", "lang", mean_gain.alias("gain"))
        )

    def _verdicts(self, scored: DataFrame, extra_gains: DataFrame) -> DataFrame:
        """Add ``extra_gains`` to each row's sums and predict the highest-scoring language."""
        gains_by_row = (
            extra_gains.repartition("row")
            .groupBy("row", "lang")
            .agg(F.sum("gain").alias("gain"))
            .groupBy("row")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("lang", "gain"))).alias(
                    "added"
                )
            )
        )

        def add_extra_gain(gain: Column, lang: Column) -> Column:
            return gain + F.coalesce(
                F.try_element_at("added", lang.cast("bigint")), F.lit(0)
            )

        def add_odds(acc: Column, gain: Column) -> Column:
            # Words are not independent, so scale the evidence by the square root of the word count.
            return acc + F.pow(
                10, (gain - F.col("best")) / _FIXED_POINT_SCALE / F.sqrt("n_words")
            )

        best_position = F.array_position("sums", F.col("best")).cast("int")
        best_lang = F.element_at(F.lit(self.languages), best_position)
        has_words = F.col("n_words") > 0
        score = 1 / F.aggregate("sums", F.lit(0.0), add_odds)
        return (
            scored.join(gains_by_row, "row", "left")
            .withColumn("sums", F.transform("sums", add_extra_gain))
            .withColumn("best", F.array_max("sums"))
            .select(
                "doc_id",
                F.when(has_words, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
                F.when(has_words, score).otherwise(0.0).alias("score"),
            )
        )


def train_language_identifier(
    docs: DataFrame, max_ngram_order: int = MAX_NGRAM_ORDER
) -> LanguageIdentifier:
    """Train on the ``text`` of all rows with a non-null ``lang``, including duplicate rows."""
    labelled = docs.where(F.col("lang").isNotNull())
    doc_counts = collect_config(labelled.groupBy("lang").count(), "languages")
    languages = [
        lang for lang, _ in sorted(doc_counts, key=lambda row: (-row[1], row[0]))
    ]
    lang_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )

    texts = labelled.select(lang_idx.alias("lang"), _letters_only_text())
    words = map_batches(
        texts, _count_words, "lang bigint, word string, count_all bigint"
    )
    words = words.groupBy("lang", "word").agg(F.sum("count_all").alias("count"))
    words = materialize_as_parquet(
        words.withColumn("order", F.lit(_WHOLE_WORD_ORDER)), "language-words"
    )
    ngrams = map_batches(
        words,
        partial(_count_ngrams, longest=max_ngram_order),
        "lang bigint, gram bigint, count_sum bigint, order bigint",
    )
    ngrams = ngrams.groupBy("lang", "order", "gram").agg(
        F.sum("count_sum").alias("count")
    )
    ngrams = materialize_as_parquet(ngrams, "language-grams")

    counts = words.unionByName(ngrams, allowMissingColumns=True)
    totals = np.ones((len(languages), max_ngram_order + 1), np.int64)
    for lang, order, total in (
        counts.groupBy("lang", "order").agg(F.sum("count")).collect()
    ):
        totals[lang, order] = total
    flat_idx = (F.col("lang") * totals.shape[1] + F.col("order")).cast("int")
    log_freq = F.log10(F.col("count") / F.get(F.lit(totals.ravel()), flat_idx))
    floor = -math.log10(totals.max(initial=1)) - _PENALTY
    gain = F.rint((log_freq - floor) * _FIXED_POINT_SCALE).cast("bigint")
    return LanguageIdentifier(
        languages,
        max_ngram_order,
        words.withColumn("gain", gain),
        ngrams.withColumn("gain", gain),
    )
