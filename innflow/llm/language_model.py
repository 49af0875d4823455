"""Train a maximum-entropy language model on the corpus and use it to score texts.

Texts are tokenized into words, with A-Z lowercased, followed by an end token. The most frequent
tokens each have a dedicated softmax output. All other tokens are bucketed by suffix into shared
outputs. Each shared output has a tree with one leaf per training token and one for unseen words,
so the model defines a distribution over all tokens. Every decision on the path to a leaf is
conditioned on the exact preceding tokens. The softmaxes also use those tokens' outputs as backoff
features, which remain informative after a rare or unseen word.

Training uses iterative parameter mixing: in each step, every task runs gradient descent on its own
texts starting from the shared weights, and the weight deltas are averaged. Each training token is
used once.

Only a bounded vocabulary head is broadcast to tasks, along with one placeholder leaf per output
for the tail. Rare tokens and their context features are joined with the tail vocabulary to look up
their exact count and their leaf in the tail tree. The join has no hot keys because frequent tokens
are excluded from it.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.llm.frequencies import select_most_frequent
from innflow.llm.maxent import (
    Features,
    TreeSoftmax,
    ModelShape,
    FactoredSoftmax,
    WordTrees,
    aligned_copy,
)
from innflow.llm.rows import text_or_empty
from innflow.llm.words import (
    BATCH_BYTES,
    WordBatch,
    hash_strings,
    counts_to_offsets,
    rebatch_by_size,
    deterministic_text_batches,
)
from innflow.operators.ordering import with_global_row_number
from innflow.session import limit_arrow_batches
from innflow.tasks import map_batches
from innflow.workspace import materialize_as_parquet

SMOOTHING = 0.5

# Together, these limit the broadcast vocabulary head to 16 MiB of text.
HEAD_TOKENS = 1 << 18
HEAD_TOKEN_BYTES = 64

# Words are never empty, so the end token cannot collide with one.
_END = ""
_ENDING_BYTES = 3

# Weight deltas are split into _BLOCKS blocks and tree-aggregated, _FAN_IN tasks at a time.
_BLOCKS = 256
_FAN_IN = 4096

# Each task emits a model-sized weight delta regardless of its input size. When there are more
# partitions than cores, coalesce up to this many partitions per task to amortize that cost.
_PARTITIONS_PER_TASK = 8

# A token's features use far more memory than its text. Training needs a full batch of them to
# shuffle, but stages that process each text independently use this smaller batch size.
_READING_BYTES = BATCH_BYTES // 4

# Minimum batch size for rare tokens. Tokens in a batch share the tree paths to their leaves.
_RARE_AT_ONCE = 1 << 17

_RARE = "rare array<struct<token: string, history: binary>>"
_SUMS = f"""
    doc_id bigint, n_tokens bigint, n_head bigint, log_counts double, log_lift double, {_RARE}
"""


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of concatenated texts.

    ``codes`` index into ``distinct``, and ``lengths`` holds the token count of each text.
    """

    lengths: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = WordBatch(pc.ascii_lower(texts))
        distinct, codes = words.encoded()
        codes = np.insert(codes, words.offsets[1:], len(distinct))
        return cls(
            words.counts + 1, codes, pa.concat_arrays([distinct, pa.array([_END])])
        )


class HeadTokenIndex:
    """Looks up tokens in the vocabulary head by hash, avoiding a full scan for every batch."""

    def __init__(self, head: pa.Array):
        hashes = hash_strings(head)
        self._head = head
        self._ranks = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._ranks]

    def ranks(self, tokens: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each token's rank in the head, or -1. String comparison resolves collisions."""
        ranks = np.full(len(tokens), -1)
        order = np.argsort(hashes)
        if not len(self._head):
            return ranks
        positions = self._hashes[:-1].searchsorted(hashes := hashes[order])
        is_found = self._hashes[positions] == hashes
        ranks[order[is_found]] = self._ranks[positions[is_found]]
        candidates = self._head.take(pa.array(ranks, mask=ranks < 0))
        if len(
            collisions := pc.indices_nonzero(
                pc.not_equal(candidates, tokens)
            ).to_numpy()
        ):
            ranks[collisions] = pc.index_in(
                tokens.take(collisions), self._head
            ).fill_null(-1)
        return ranks


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary head, most frequent first, and the mapping from tokens to model outputs."""

    shape: ModelShape
    head: pa.Array
    output_of_group: np.ndarray
    masses: np.ndarray
    trees: WordTrees
    head_leaves: np.ndarray
    leaf_counts: np.ndarray
    index: HeadTokenIndex

    def read(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's features, output and leaf. Tail placeholder leaves have count 0."""
        num_dedicated = self.shape.outputs // 2
        hashes = hash_strings(tokens.distinct)
        rank = self.index.ranks(tokens.distinct, hashes)
        token_bytes = tokens.distinct.cast(pa.binary())
        suffixes = pc.binary_slice(
            token_bytes, -_ENDING_BYTES, 1 << 31
        ).dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64
        )
        suffix_groups = (
            num_dedicated + checksums[suffixes.indices.to_numpy()] % num_dedicated
        )
        outputs = self.output_of_group[
            np.where((rank >= 0) & (rank < num_dedicated), rank, suffix_groups)
        ]
        leaves = self.trees.firsts[outputs]
        leaves[rank >= 0] = self.head_leaves[rank[rank >= 0]]
        features = self.shape.features(hashes[tokens.codes], tokens.lengths)
        return features, outputs[tokens.codes], leaves[tokens.codes]

    def with_backoff(
        self, features: np.ndarray, outputs: np.ndarray, tokens: Tokens
    ) -> Features:
        """Append backoff features: the same contexts, built from the preceding tokens' outputs."""
        return [*features, *self.shape.features(outputs, tokens.lengths)]

    def shared_output(self) -> Column:
        """Return an expression that maps the suffix of the ``token`` column to its output."""
        num_dedicated = self.shape.outputs // 2
        return F.get(
            F.lit(self.output_of_group[num_dedicated:]),
            _suffix_bucket(num_dedicated).cast("int"),
        )


def _suffix_bucket(num_buckets: int) -> Column:
    suffix = F.substring(F.col("token").cast("binary"), -_ENDING_BYTES, _ENDING_BYTES)
    return F.crc32(suffix) % num_buckets


def _collect_rare_tokens(
    tokens: Tokens, features: np.ndarray, is_rare: np.ndarray
) -> pa.Array:
    """List each text's rare tokens, with the high 32 bits of their features as ``history``."""
    indices = np.flatnonzero(is_rare)
    high_bits = pa.py_buffer((features[:, indices].T >> 32).astype("<u4").tobytes())
    histories = pa.Array.from_buffers(
        pa.binary(4 * len(features)), len(indices), [None, high_bits]
    )
    fields = [tokens.distinct.take(tokens.codes[indices]), histories.cast(pa.binary())]
    rare_tokens = pa.StructArray.from_arrays(fields, ["token", "history"])
    return pa.ListArray.from_arrays(
        indices.searchsorted(counts_to_offsets(tokens.lengths)), rare_tokens
    )


def _read_rare_token_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield rare-token rows in large batches, along with the features decoded from ``history``."""
    tables = (pa.table(batch) for batch in batches if len(batch))
    for table in tables:
        while len(table) < _RARE_AT_ONCE and (next_table := next(tables, None)):
            table = pa.concat_tables([table, next_table])
        high_bits = np.frombuffer(b"".join(table["history"].to_numpy()), "<u4")
        yield table, high_bits.reshape(len(table), -1).T.astype(np.uint64) << 32


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        tokens = Tokens.of(batch["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _build_lexicon(vocab_df: DataFrame, shape: ModelShape, head_tokens: int) -> Lexicon:
    """Build the lexicon, splitting the outputs evenly between single tokens and suffix buckets.

    Outputs are sorted by frequency, so the softmax classes correspond to frequency bands.
    """
    num_dedicated = shape.outputs // 2
    short_tokens_df = vocab_df.filter(F.octet_length("token") <= HEAD_TOKEN_BYTES)
    head = select_most_frequent(short_tokens_df, "count", head_tokens).withColumn(
        "group", _suffix_bucket(num_dedicated)
    )
    head = head.toArrow().sort_by([("count", "descending"), ("token", "ascending")])
    tokens = head["token"].combine_chunks()
    counts = head["count"].to_numpy()

    suffix_masses_df = (
        vocab_df.filter(~F.col("token").isin(tokens[:num_dedicated].to_pylist()))
        .groupBy(_suffix_bucket(num_dedicated))
        .agg(F.sum(F.col("count") + SMOOTHING))
    )
    masses = np.full(shape.outputs, SMOOTHING)
    masses[: len(counts[:num_dedicated])] += counts[:num_dedicated]
    for group, mass in suffix_masses_df.collect():
        masses[num_dedicated + group] += mass
    mass_order = np.argsort(-masses, kind="stable")
    output_of_group = np.argsort(mass_order)
    masses = masses[mass_order]

    ranks = np.arange(len(tokens))
    outputs = output_of_group[
        np.where(ranks < num_dedicated, ranks, num_dedicated + head["group"].to_numpy())
    ]
    tail_masses = masses - np.bincount(outputs, counts + SMOOTHING, shape.outputs)
    tail_outputs = np.flatnonzero(tail_masses)
    outputs = np.append(tail_outputs, outputs)
    leaf_counts = np.append(0 * tail_outputs, counts)
    order = np.argsort(outputs, kind="stable")
    leaf_masses = np.append(tail_masses[tail_outputs], counts + SMOOTHING)
    trees = WordTrees(outputs[order], leaf_masses[order], np.ones_like(order))
    leaves = np.argsort(order)[len(tail_outputs) :]
    index = HeadTokenIndex(tokens)
    return Lexicon(
        shape, tokens, output_of_group, masses, trees, leaves, leaf_counts[order], index
    )


def _build_tail_vocabulary(
    vocab_df: DataFrame, lexicon: Lexicon
) -> tuple[DataFrame, WordTrees]:
    """Return ``(token, count, leaf)`` for tokens outside the head, and the tail trees.

    The last leaf of each tree is reserved for unseen words.
    """
    counts = lexicon.leaf_counts[lexicon.head_leaves]
    is_frequent = F.col("count") >= int(counts.min()) if len(counts) else F.lit(False)
    rare_df = vocab_df.filter(
        ~is_frequent | (F.octet_length("token") > HEAD_TOKEN_BYTES)
    )
    rare_df = rare_df.withColumn("output", lexicon.shared_output())
    ranked_df = with_global_row_number(
        rare_df, [F.asc("output"), F.desc("count"), F.asc("token")]
    )
    leaf = (F.col("position") - 1 + F.col("output")).alias("leaf")

    # Safe to collect: an output with n occurrences has fewer than sqrt(2n) distinct counts.
    runs = rare_df.groupBy("output", "count").agg(F.count("*")).toArrow()
    unseen_runs = [(output, 0, 1) for output in range(lexicon.shape.outputs)]
    runs = np.vstack(
        [np.column_stack([column.to_numpy() for column in runs.columns]), unseen_runs]
    )
    outputs, counts, run_lengths = runs[np.lexsort([-runs[:, 1], runs[:, 0]])].T
    tail_df = materialize_as_parquet(
        ranked_df.select("token", "count", leaf), "rare-tokens"
    )
    return tail_df, WordTrees(outputs, counts + SMOOTHING, run_lengths)


def _train_head(
    lexicon: Broadcast,
    batches: Iterable[pa.RecordBatch],
    weights: np.ndarray,
    rate: float,
) -> Iterator[int]:
    softmax = FactoredSoftmax(lexicon.value.shape, lexicon.value.masses, weights[0])
    tree_softmax = TreeSoftmax(lexicon.value.trees, weights[1])

    def train_batch(texts: pa.Array) -> int:
        tokens = Tokens.of(texts)
        # Release the memory used for tokenization; Arrow would retain it and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        features, outputs, leaves = lexicon.value.read(tokens)
        softmax.descend(
            lexicon.value.with_backoff(features, outputs, tokens), outputs, rate
        )
        tree_softmax.descend(features, leaves, rate)
        return len(outputs)

    yield from map(train_batch, deterministic_text_batches(batches))


def _train_tail(
    trees: Broadcast,
    batches: Iterable[pa.RecordBatch],
    weights: np.ndarray,
    rate: float,
) -> Iterator[int]:
    tree_softmax = TreeSoftmax(trees.value, weights)
    for table, features in _read_rare_token_batches(batches):
        tree_softmax.descend(features, table["leaf"].to_numpy(), rate)
        yield len(table)


def _build_rare_token_examples(
    texts_df: DataFrame, lexicon: Broadcast, tail_df: DataFrame
) -> DataFrame:
    """Return ``(step, leaf, history)`` for every occurrence of a token outside the head."""

    def extract_rare_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _READING_BYTES):
            tokens = Tokens.of(batch["text"])
            features, _, leaves = lexicon.value.read(tokens)
            rare_tokens = _collect_rare_tokens(
                tokens, features, lexicon.value.leaf_counts[leaves] == 0
            )
            yield pa.record_batch({"step": batch["step"], "rare": rare_tokens})

    rare_df = map_batches(
        texts_df, extract_rare_tokens, f"step bigint, {_RARE}"
    ).select("step", F.inline("rare"))
    joined_df = rare_df.join(tail_df.hint("shuffle_hash"), "token")
    return materialize_as_parquet(
        joined_df.select("step", "leaf", "history"), "rare-examples"
    )


def _sum_weight_deltas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    deltas = defaultdict(lambda: np.zeros(1))
    token_counts = defaultdict(int)
    for batch in batches:
        for row in batch.to_pylist():
            key = row["shard"], row["block"]
            deltas[key] = deltas[key] + np.frombuffer(row["change"], np.float32)
            token_counts[key] += row["tokens"]
    for (shard, block), delta in deltas.items():
        sums = {
            "tokens": token_counts[shard, block],
            "change": delta.astype(np.float32).tobytes(),
        }
        yield pa.RecordBatch.from_pylist([{"block": block, **sums, "shard": shard}])


def _num_training_tasks(examples_df: DataFrame) -> int:
    """Return a task count that keeps all cores busy with few tasks.

    Each task reads at most ``_PARTITIONS_PER_TASK`` partitions.
    """
    num_cores = examples_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(examples_df.rdd.getNumPartitions(), 1)
    return min(
        num_partitions,
        num_cores * -(-num_partitions // (num_cores * _PARTITIONS_PER_TASK)),
    )


def _average_weight_delta(
    examples_df: DataFrame,
    train_fn: Callable[..., Iterator[int]],
    weights: np.ndarray,
    rate: float,
) -> np.ndarray:
    """Train each task on its own examples and return the token-weighted mean weight delta.

    ``train_fn`` updates the weights in place and yields the number of tokens in each batch.
    """
    initial_weights = examples_df.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = aligned_copy(initial_weights.value)
        if num_tokens := sum(train_fn(batches, local_weights, rate)):
            local_weights -= initial_weights.value
            local_weights *= num_tokens
            for block, delta in enumerate(
                np.array_split(local_weights.ravel(), _BLOCKS)
            ):
                row = {"block": block, "tokens": num_tokens, "change": delta.tobytes()}
                yield pa.RecordBatch.from_pylist([row])

    num_shards = _num_training_tasks(examples_df)
    examples_df = examples_df.coalesce(num_shards)
    deltas_df = map_batches(
        examples_df, train_partition, "block bigint, tokens bigint, change binary"
    )
    deltas_df = deltas_df.withColumn("shard", F.spark_partition_id().cast("bigint"))
    while num_shards > 1:
        resharded_df = deltas_df.withColumn("shard", F.floor(F.col("shard") / _FAN_IN))
        deltas_df = map_batches(
            resharded_df.repartition("shard", "block"),
            _sum_weight_deltas,
            deltas_df.schema,
        )
        num_shards = -(-num_shards // _FAN_IN)
    mean_delta = np.zeros(weights.shape, np.float32)
    blocks = np.array_split(mean_delta.ravel(), _BLOCKS)
    for block, num_tokens, delta in deltas_df.select(
        "block", "tokens", "change"
    ).collect():
        blocks[block][:] = np.frombuffer(delta, np.float32) / num_tokens
    initial_weights.destroy()
    return mean_delta


def _fit_weights(
    examples_df: DataFrame,
    train_fn: Callable[..., Iterator[int]],
    weights: np.ndarray,
    steps: int,
    rate: float,
) -> Broadcast:
    for step in range(steps):
        step_df = examples_df.filter(F.col("step") == step)
        weights = weights + _average_weight_delta(
            step_df, train_fn, weights, rate / np.sqrt(step + 1)
        )
    return examples_df.sparkSession.sparkContext.broadcast(weights)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``vocabulary`` holds the materialized training token counts."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    weights: Broadcast
    tail: DataFrame
    tail_trees: Broadcast
    tail_weights: Broadcast

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every input row.

        ``score`` is the text's log10 probability, and ``base_score`` is its log10 probability under
        a smoothed unigram model. A text that is null or has no words is scored as just the end
        token, and long texts are not truncated. Rows are scored independently, regardless of their
        IDs or any duplicates. Extra columns are ignored.
        """
        limit_arrow_batches(docs_df.sparkSession)
        head_scores_df = self._score_with_head(docs_df)
        log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
        tail_scores_df = (
            self._score_with_tail(head_scores_df)
            .groupBy("row")
            .agg(
                F.count("count").alias("n_rare"),
                _fixed_point_sum(log_count).alias("rare_log_counts"),
                _fixed_point_sum(F.col("lift")).alias("rare_lift"),
            )
        )
        log_total = np.log10(self.train_tokens + SMOOTHING * (self.distinct_tokens + 1))
        log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0))
        return head_scores_df.join(tail_scores_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * float(log_total)).alias("base_score"),
            (log_counts + F.col("log_lift") + F.coalesce("rare_lift", F.lit(0))).alias(
                "score"
            ),
        )

    def _score_with_head(self, docs_df: DataFrame) -> DataFrame:
        """Compute the score terms that need no rare-token counts, keyed by a unique ``row`` ID."""
        lexicon, weights = self.lexicon, self.weights

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_weights = aligned_copy(weights.value)
            softmax = FactoredSoftmax(
                lexicon.value.shape, lexicon.value.masses, local_weights[0]
            )
            tree_softmax = TreeSoftmax(lexicon.value.trees, local_weights[1])
            log_masses = np.log10(lexicon.value.masses)
            for batch in rebatch_by_size(batches, _READING_BYTES):
                tokens = Tokens.of(batch["text"])
                features, outputs, leaves = lexicon.value.read(tokens)
                counts = lexicon.value.leaf_counts[leaves]
                all_features = lexicon.value.with_backoff(features, outputs, tokens)
                lift = (
                    softmax.log10_probabilities(all_features, outputs)
                    - log_masses[outputs]
                )
                lift += tree_softmax.log10_lifts(features, leaves)
                starts = counts_to_offsets(tokens.lengths)[:-1]
                in_head = counts > 0
                n_head = np.add.reduceat(in_head, starts, dtype=np.int64)
                log_counts = np.add.reduceat(
                    np.log10(counts + SMOOTHING) * in_head, starts
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": tokens.lengths.astype(np.int64),
                        "n_head": n_head,
                        "log_counts": log_counts,
                        "log_lift": np.add.reduceat(lift, starts),
                        "rare": _collect_rare_tokens(tokens, features, ~in_head),
                    }
                )

        texts_df = docs_df.select(F.col("doc_id").cast("bigint"), text_or_empty())
        scores_df = map_batches(texts_df, score_batches, _SUMS).withColumn(
            "row", F.monotonically_increasing_id()
        )
        return materialize_as_parquet(scores_df, "text-scores")

    def _score_with_tail(self, head_scores_df: DataFrame) -> DataFrame:
        """Return ``(row, count, lift)`` for every rare token. Unseen tokens have a null count."""
        trees = self.tail_trees
        weights = self.tail_weights

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree_softmax = TreeSoftmax(trees.value, weights.value)
            for table, features in _read_rare_token_batches(batches):
                lift = pa.array(
                    tree_softmax.log10_lifts(features, table["leaf"].to_numpy())
                )
                yield from table.select(["row", "count"]).append_column(
                    "lift", lift
                ).to_batches()

        output = self.lexicon.value.shared_output().cast("int")
        leaf = F.coalesce("leaf", F.get(F.lit(trees.value.firsts[1:] - 1), output))
        joined_df = (
            head_scores_df.select("row", F.inline("rare"))
            .join(self.tail.hint("shuffle_hash"), "token", "left")
            .select("row", "count", "history", leaf.alias("leaf"))
        )
        return map_batches(
            joined_df, score_batches, "row bigint, count bigint, lift double"
        )


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point so that the result does not depend on partition order."""
    scale = float(1 << 32)
    return F.sum(F.rint(value * scale).cast("bigint")) / scale


def train_language_model(
    docs_df: DataFrame,
    shape: ModelShape = ModelShape(),
    steps: int = 2,
    rate: float = 0.4,
    head_tokens: int = HEAD_TOKENS,
) -> LanguageModel:
    """Train a model on the full ``text`` of every row, splitting the rows across ``steps`` steps.

    Null texts are treated as empty, and duplicate rows are counted each time. Empty input produces
    a model with an empty vocabulary and a uniform distribution over its outputs.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(text_or_empty())
    limit_arrow_batches(spark)
    counts_df = map_batches(texts_df, _count_tokens, "token string, count bigint")
    vocab_df = materialize_as_parquet(
        counts_df.groupBy("token").agg(F.sum("count").alias("count")), "vocabulary"
    )
    num_tokens, vocab_size = vocab_df.agg(F.sum("count"), F.count("*")).first()
    lexicon = spark.sparkContext.broadcast(_build_lexicon(vocab_df, shape, head_tokens))
    tail_df, trees = _build_tail_vocabulary(vocab_df, lexicon.value)
    trees = spark.sparkContext.broadcast(trees)

    texts_df = texts_df.withColumn("step", F.pmod(F.xxhash64("text"), F.lit(steps)))
    weights = _fit_weights(
        texts_df,
        partial(_train_head, lexicon),
        np.stack([shape.zeros()] * 2),
        steps,
        rate,
    )
    rare_df = _build_rare_token_examples(texts_df, lexicon, tail_df)
    tail_weights = _fit_weights(
        rare_df, partial(_train_tail, trees), shape.zeros(), steps, rate
    )
    return LanguageModel(
        vocab_df,
        num_tokens or 0,
        vocab_size,
        lexicon,
        weights,
        tail_df,
        trees,
        tail_weights,
    )
