"""Block-based shuffle for records that are too small to justify one Spark row each.

Records are packed into compressed blocks, one row per batch and destination partition. With very
many partitions, the blocks would shrink to single records. In that case the shuffle runs in several
passes, routing to coarse partition ranges first, so that blocks stay large at any scale.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = "destination int, items bigint, columns bigint, numbers binary, keys binary"

# Maximum number of blocks that a batch is split into in one pass.
FAN_OUT = 8192


class ShuffleRecords(NamedTuple):
    """Records to shuffle, each a row of 64-bit ``numbers`` and a row of ``keys`` bytes.

    ``numbers`` are delta-encoded, so they should vary little between consecutive records.
    """

    numbers: np.ndarray
    keys: np.ndarray


def _compress_block(numbers: np.ndarray) -> bytes:
    """Delta- and zigzag-encode the rows, split them into byte planes and compress with zstd."""
    deltas = np.diff(numbers, axis=0, prepend=0)
    byte_planes = ((deltas << 1) ^ (deltas >> 63)).view(np.uint8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_blocks(blocks: pa.Table) -> list[ShuffleRecords]:
    """Decode the blocks and concatenate their records into one group per key width."""
    by_width = defaultdict(list)
    for block in blocks.to_pylist():
        count = block["items"]
        key_width = len(block["keys"]) // block["items"]
        byte_planes = pa.decompress(
            block["numbers"], 8 * block["columns"] * count, "zstd"
        )
        zigzag = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(-1, count)
            .T.copy()
            .view(np.uint64)
        )
        numbers = np.cumsum((zigzag >> 1) ^ -(zigzag & 1), axis=0).view(np.int64)
        keys = np.frombuffer(block["keys"], np.uint8).reshape(count, key_width)
        by_width[key_width].append((numbers, keys))
    return [
        ShuffleRecords(*map(np.concatenate, zip(*group, strict=True)))
        for group in by_width.values()
    ]


def _partition_into_blocks(records: ShuffleRecords, range_size: int) -> pa.Table:
    """Build one block per range of ``range_size`` destination partitions.

    The last column of ``records.numbers`` holds each record's destination. Each block is routed to
    an arbitrary partition within its range.
    """
    destinations = records.numbers[:, -1]
    range_ids = destinations // range_size
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    groups = np.split(order, np.flatnonzero(np.diff(range_ids[order], append=-1)) + 1)[
        :-1
    ]
    targets = [
        range_ids[idx[0]] * range_size + destinations[idx].sum() % range_size
        for idx in groups
    ]
    return pa.table(
        {
            "destination": pa.array(targets, pa.int32()),
            "items": pa.array(map(len, groups), pa.int64()),
            "columns": pa.repeat(records.numbers.shape[1], len(groups)),
            "numbers": pa.array(
                [_compress_block(records.numbers[idx]) for idx in groups], pa.binary()
            ),
            "keys": pa.array(
                [records.keys[idx].tobytes() for idx in groups], pa.binary()
            ),
        }
    )


class BlockShuffle:
    """Hash-partitions records into at least ``min_partitions`` destination partitions."""

    def __init__(self, min_partitions: int):
        num_passes = max(math.ceil(math.log(min_partitions, FAN_OUT)), 1)
        fan_out = math.ceil(min_partitions ** (1 / num_passes))
        self._destinations = fan_out**num_passes
        self._spans = [fan_out**power for power in reversed(range(num_passes))]

    def send(self, hashes: np.ndarray, items: ShuffleRecords) -> pa.Table:
        """Partition ``items`` by their unsigned ``hashes`` into rows with the ``BLOCKS`` schema.

        Call this from within a Spark task.
        """
        destinations = (hashes % self._destinations).astype(np.int64)
        records = ShuffleRecords(
            np.column_stack([items.numbers, destinations]), items.keys
        )
        return _partition_into_blocks(records, self._spans[0])

    def receive(
        self,
        blocks_df: DataFrame,
        func: Callable[[list[ShuffleRecords]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and apply ``func`` to the records of each destination partition."""

        def apply_per_partition(
            df: DataFrame, handler: Callable, output_schema: str
        ) -> DataFrame:
            grouped = df.repartitionById(self._destinations, "destination").groupBy(
                "destination"
            )
            return grouped.applyInArrow(
                lambda table: handler(_decompress_blocks(table)), output_schema
            )

        def make_partitioner(
            range_size: int,
        ) -> Callable[[list[ShuffleRecords]], pa.Table]:
            return lambda groups: pa.concat_tables(
                _partition_into_blocks(items, range_size) for items in groups
            )

        def apply_func(groups: list[ShuffleRecords]) -> pa.Table:
            return func(
                [ShuffleRecords(numbers[:, :-1], keys) for numbers, keys in groups]
            )

        for range_size in self._spans[1:]:
            blocks_df = apply_per_partition(
                blocks_df, make_partitioner(range_size), BLOCKS
            )
        return apply_per_partition(blocks_df, apply_func, schema)
