"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

A covering family (Pagh, 2016) is a set of bit masks such that, for any ``radius`` bits, at least
one mask excludes all of them. Two fingerprints within the radius are equal under that mask, so
grouping by masked fingerprint produces no false negatives.

Fingerprints are deduplicated before the search, so exact duplicates add no cost. Oversized buckets
are split recursively with a covering family over the bits their mask excludes. Each split halves
the free bits, and a bucket with ``f`` free bits has at most ``2 ** f`` members, so splitting always
terminates. Buckets emit spanning-tree edges instead of all matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from innflow.llm.rows import (
    ROW_KEY_COLUMNS,
    with_row_key,
    row_key,
    text_or_empty,
    join_decisions,
)
from innflow.llm.words import (
    WordBatch,
    enumerate_groups,
    slices_by_size,
    rebatch_by_size,
)
from innflow.operators.components import connected_components, min_component_labels
from innflow.operators.shaping import union_all
from innflow.operators.sizing import collect_config, prepare_for_skew_join
from innflow.tasks import map_batches
from innflow.workspace import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SHINGLE_SEED = 42

# Buckets larger than this are split before pairwise comparison.
BUCKET_SIZE = 512

_MEMBERS_PER_BATCH = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's fingerprint as the bitwise majority of its shingles' XXH64 hashes."""
    words = WordBatch(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    text_idx, shingle_idx = enumerate_groups(shingle_counts)
    starts = words.offsets[text_idx] + shingle_idx
    digests = map(
        xxh64_intdigest,
        words.runs(starts, starts + widths[text_idx]),
        repeat(SHINGLE_SEED),
    )
    hashes = np.fromiter(digests, "<u8", len(starts))
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return a covering family of signed 64-bit masks that all include ``fixed_bits``.

    For any ``radius`` free bits, at least one mask excludes all of them. Each free bit is labelled
    with a non-zero binary vector of length ``radius + 1``, and a vector's mask contains the bits
    whose label has an odd inner product with it. The guarantee holds because, for any ``radius``
    labels, some non-zero vector is orthogonal to all of them.
    """
    vectors = range(1, 2 << radius)
    free_bits = [
        value
        for value in (*(1 << bit for bit in range(63)), -1 << 63)
        if not fixed_bits & value
    ]
    labelled_bits = [
        (value, vectors[i % len(vectors)]) for i, value in enumerate(free_bits)
    ]
    return sorted(
        {
            fixed_bits
            | sum(
                value
                for value, label in labelled_bits
                if (label & vector).bit_count() % 2
            )
            for vector in vectors
        }
    )


def _spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges linking each bucket member to the first member of its component in the bucket."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for bucket_slice in slices_by_size(sizes, _MEMBERS_PER_BATCH):
            members = batch["members"][bucket_slice].flatten().to_numpy()
            bucket_idx, member_idx = enumerate_groups(sizes[bucket_slice])
            successor_counts = sizes[bucket_slice][bucket_idx] - member_idx - 1
            root = left = np.arange(len(members))
            for step in range(1, sizes[bucket_slice].max()):
                left = left[successor_counts[left] >= step]
                diff_bits = (members[left] ^ members[left + step]).view(np.uint64)
                matches = left[np.bitwise_count(diff_bits) <= radius]
                if (root[matches] != root[matches + step]).any():
                    root = min_component_labels(
                        root[matches], root[matches + step], len(members)
                    )[root]
            non_root = members != members[root]
            yield pa.record_batch(
                {"left": members[root][non_root], "right": members[non_root]}
            )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(left, right)`` edges with the same components as all pairs within ``radius`` bits."""
    # With only ``radius`` free bits, all members match each other and the bucket cannot be split.
    bucket_size = max(bucket_size, 1 << radius)
    pending_df = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("mask")
    ).distinct()
    masks, bucket_dfs = [0], []
    while masks:
        families = F.array(
            *(F.lit(np.array(covering_masks(radius, mask))) for mask in masks)
        )
        refined_masks = F.map_from_arrays(F.lit(np.array(masks)), families)[
            F.col("mask")
        ]
        masked_df = pending_df.select(
            "fingerprint", F.explode(refined_masks).alias("mask")
        )
        # Deduplicate, because different masks can be refined into the same mask.
        masked_df = (masked_df.distinct() if len(masks) > 1 else masked_df).withColumn(
            "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        collisions_df = (
            masked_df.groupBy("mask", "bucket").count().filter(F.col("count") > 1)
        )
        members_df = materialize_as_parquet(
            masked_df.join(prepare_for_skew_join(collisions_df), ["mask", "bucket"]),
            "simhash-buckets",
        )
        bucket_dfs.append(
            members_df.filter(F.col("count") <= bucket_size)
            .groupBy("mask", "bucket")
            .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
            .select("members")
        )
        pending_df = members_df.filter(F.col("count") > bucket_size)
        masks = [
            row.mask
            for row in collect_config(pending_df.select("mask").distinct(), "masks")
        ]
    emit_edges = partial(_spanning_edges, radius=radius)
    return map_batches(union_all(bucket_dfs), emit_edges, "left bigint, right bigint")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            fingerprints = pa.array(simhash(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts_df = docs.select(F.col("doc_id").cast("bigint"), *row_key(), text_or_empty())
    schema = "doc_id bigint, row_id bigint, row_digest bigint, fingerprint bigint"
    return materialize_as_parquet(
        map_batches(texts_df, fingerprint_batches, schema), "simhash"
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(fingerprint, group)`` and ``(group, first)``, where ``first`` is the lowest-id row."""
    components_df = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY_COLUMNS)
    members_df = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"))
        .join(components_df.toDF("fingerprint", "component"), "fingerprint", "left")
        .select(
            "fingerprint",
            F.coalesce("component", "fingerprint").alias("group"),
            "first",
        )
    )
    members_df = materialize_as_parquet(members_df, "simhash-groups")
    return members_df.drop("first"), members_df.groupBy("group").agg(
        F.min("first").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the lowest id in the connected component. Only A-Z are lower-cased. A text
    shorter than a shingle is treated as one shingle, a null or wordless text has fingerprint 0,
    and long texts are not truncated. Duplicate rows each produce an output row. ``component_id``
    is null only if every id in the group is null. Extra columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members_df, representatives_df = _cluster_fingerprints(fingerprints, max_distance)
    component_ids_df = members_df.join(
        prepare_for_skew_join(representatives_df), "group"
    ).select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return fingerprints.join(component_ids_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, with all columns unchanged.

    The row with the lowest id is kept, nulls last. If several rows share that id, only one is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    _, representatives_df = _cluster_fingerprints(fingerprints, max_distance)
    keyed_df = with_row_key(docs)
    # Deduplicate before the shuffle. This sorts the texts, so skip it when row keys are unique.
    if (
        not fingerprints.groupBy(*ROW_KEY_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        keyed_df = keyed_df.dropDuplicates(ROW_KEY_COLUMNS)
    return join_decisions(
        keyed_df, representatives_df.select("first.*").select(*ROW_KEY_COLUMNS)
    ).select("row.*")
