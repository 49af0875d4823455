"""Pack documents into fixed-length token sequences with minimal padding.

Documents are tokenized once and split into full-window chunks plus a remainder. The planner only
receives the histogram of chunk lengths. Each chunk's position is then computed from its length and
its rank among chunks of that length, so a frequent length is never shuffled to a single task.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innflow.llm.packing_plan import SlotRange, plan_packing
from innflow.llm.rows import text_or_empty
from innflow.llm.token_ids import TOKEN_ID_DTYPE, split_at_offsets, shared_encoder
from innflow.llm.words import enumerate_groups, counts_to_offsets, rebatch_by_size
from innflow.operators.sizing import broadcast_if_small
from innflow.tasks import map_batches
from innflow.workspace import materialize_as_parquet

WINDOW_TOKENS = 1024
EOS_TOKEN_ID = 0

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, rank bigint, ids binary"


def _chunk_documents(
    docs: DataFrame, tokenizer_file: str, window: int, eos_id: int
) -> DataFrame:
    """Tokenize and chunk documents, adding a ``rank`` within each partition (``part``) and length."""
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(window + 1, np.int64)
        for batch in rebatch_by_size(batches):
            ids, offsets = shared_encoder(tokenizer_json.value).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            doc_idx, chunk_idx = enumerate_groups(-(-doc_tokens // window))
            length = np.minimum(doc_tokens[doc_idx] - chunk_idx * window, window)
            counts = np.bincount(length, minlength=window + 1)
            rank = running_counts[length]
            rank[np.argsort(length, kind="stable")] += enumerate_groups(counts)[1]
            running_counts += counts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": chunk_idx * window,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "rank": rank,
                    "ids": split_at_offsets(ids, counts_to_offsets(length)).cast(
                        pa.binary()
                    ),
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    chunks = map_batches(texts_df, chunk_batches, _CHUNK_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    return materialize_as_parquet(chunks, "token-pieces")


def _assign_global_rank(
    chunks: DataFrame, length_counts: DataFrame, window: int
) -> DataFrame:
    """Offset ``rank`` by the number of same-length chunks in earlier partitions.

    The offsets are joined from a lookup table with one row per partition.
    """

    def backfill_offsets(entry: Column, index: Column) -> Column:
        previous_length = F.coalesce(F.get("entries", index - 1)["length"], F.lit(-1))
        return F.array_repeat(
            entry["earlier"], (entry["length"] - previous_length).cast("int")
        )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    offsets_df = (
        length_counts.withColumn("earlier", rank_offset)
        .groupBy("part")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "earlier"))).alias("entries")
        )
        .select(
            "part", F.flatten(F.transform("entries", backfill_offsets)).alias("earlier")
        )
    )
    estimated_bytes = length_counts.select("part").distinct().count() * (window + 1) * 8
    return chunks.join(
        broadcast_if_small(offsets_df, estimated_bytes), "part"
    ).withColumn("rank", F.col("rank") + F.get("earlier", F.col("length").cast("int")))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
    depth: int = 3,
    min_fill: float = 0.97,
) -> DataFrame:
    """Return ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` for every chunk.

    Each document is encoded as its token ids followed by ``eos_id``, and every token belongs to
    exactly one chunk. ``ids`` stores tokens as little-endian uint32. Sequence ids and the offsets
    within a sequence start at 0 and have no gaps. The least-squares solver combines up to ``depth``
    chunks per sequence. Leftover chunks that cannot fill a sequence to ``min_fill`` may be split
    once more; set it to 0 to disable this and accept the padding.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences. Every
    row is packed, including duplicates, and null ids are preserved. Extra columns are ignored.
    """
    chunks = _chunk_documents(docs, tokenizer_file, window, eos_id)
    length_counts = chunks.groupBy("part", "length").count()
    # Safe to hold on the driver: the window bounds the size of both the histogram and the plan.
    histogram = dict(chunks.groupBy("length").count().collect())
    plan = np.array(plan_packing(histogram, window, depth, min_fill), np.int64)
    columns = list(plan.reshape(-1, len(SlotRange._fields)).T)
    slots_df = docs.sparkSession.createDataFrame(
        pa.table(columns, list(SlotRange._fields))
    )

    length = F.col("length")
    slot_idx = F.col("rank") - F.col("first_rank")
    num_sequences = F.col("sequences")
    position = (
        F.col("position")
        + slot_idx % num_sequences * window
        + _int_div(slot_idx, num_sequences) * length
    )
    positioned_df = (
        _assign_global_rank(chunks, length_counts, window)
        .join(F.broadcast(slots_df), "length")
        .filter((slot_idx >= 0) & (F.col("rank") < F.col("end_rank")))
        .withColumn("position", position)
    )

    capacity = window - F.col("position") % window
    split_offset = F.col("skipped")
    split_length = F.when(split_offset == 0, F.least(length, capacity)).otherwise(
        length - split_offset
    )
    split_points = F.when(length > capacity, F.array(F.lit(0), capacity)).otherwise(
        F.array(F.lit(0))
    )
    return positioned_df.withColumn("skipped", F.explode(split_points)).select(
        "doc_id",
        (F.col("start") + split_offset).alias("start"),
        split_length.alias("length"),
        "doc_tokens",
        _int_div(F.col("position") + split_offset, window).alias("sequence_id"),
        ((F.col("position") + split_offset) % window).alias("offset"),
        F.substring(
            "ids",
            split_offset * TOKEN_ID_DTYPE.itemsize + 1,
            split_length * TOKEN_ID_DTYPE.itemsize,
        ).alias("ids"),
    )


def assemble_sequences(
    chunks: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks in order into padded ``(sequence_id, ids, doc_ids, lengths)`` rows."""
    parts = F.col("parts")
    concatenated_ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            parts["doc_id"].alias("doc_ids"),
            parts["length"].alias("lengths"),
        )
    )
