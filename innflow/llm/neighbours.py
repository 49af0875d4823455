"""Exact top-k inner product search using a Voronoi nearest-neighbour join (Lu et al., 2012).

1. Select pivots from a bounded sample and assign each query and data row to its nearest pivot's cell.
2. Use per-cell summaries to bound the distance from a query cell's pivot to its queries' neighbours.
3. Group adjacent query cells and replicate each data row only to groups whose bounds include it.
4. Search each group locally, then merge the top results for each query.

Each group is partitioned into query shards (the ``share`` column) and data blocks, so skewed cells
do not increase task size. The sample only affects how much is pruned, never the result. If the
vectors have no cluster structure, the bounds prune little and the join degrades to a blocked scan.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from innflow.llm.voronoi import (
    RoutingTable,
    SphericalSpace,
    pairwise_distances,
    plan_routes,
)
from innflow.llm.words import counts_to_offsets
from innflow.tasks import map_batches
from innflow.workspace import materialize_as_parquet

MAX_PIVOTS = 1024
SAMPLES_PER_PIVOT = 8

# Approximate number of queries and of scalar data values compared in one task.
QUERIES_PER_GROUP = 1024
VALUES_PER_BLOCK = 1 << 20

_MAX_MATRIX_ELEMENTS = 1 << 21


def _l2_norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    """Keep rows with a non-null id and a vector whose inner products fit in ``element_type``."""
    max_norm = 2.0**31 if element_type == "bigint" else 1e150
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast(f"array<{element_type}>")
    )
    return typed_df.filter(F.col("vec_id").isNotNull() & (_l2_norm() < max_norm))


def _chunks(
    batches: Iterable[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a matrix with ``num_columns`` columns stays within the size limit."""
    max_rows = max(_MAX_MATRIX_ELEMENTS // num_columns, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _assign_cells(
    vectors: DataFrame, broadcast_space: Broadcast, as_queries: bool
) -> DataFrame:
    """Add each row's Voronoi ``cell`` and its ``distance`` from that cell's pivot."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = broadcast_space.value
        for batch in _chunks(batches, len(space.pivots) + space.dimensions):
            points = space.points(space.matrix(batch["vector"]), as_queries)
            distances = pairwise_distances(points, space.pivots)
            with_cell = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))

    return map_batches(
        vectors,
        assign_batches,
        f"{vectors.schema.toDDL()}, cell bigint, distance double",
    )


def _route_to_query_groups(
    data: DataFrame, broadcast_space: Broadcast, routes: RoutingTable
) -> DataFrame:
    """Keep data rows within the search radius of any query cell and add those cells' ``groups``."""
    group_starts = np.flatnonzero(np.diff(routes.groups, prepend=-1))

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = broadcast_space.value
        for batch in _chunks(batches, len(space.pivots) + space.dimensions):
            points = space.points(space.matrix(batch["vector"]))
            in_range = (
                pairwise_distances(points, space.pivots[routes.cells]) <= routes.reach
            )
            group_mask = np.logical_or.reduceat(in_range, group_starts, axis=1)
            groups = pa.ListArray.from_arrays(
                counts_to_offsets(group_mask.sum(axis=1)), group_mask.nonzero()[1]
            )
            yield batch.append_column("groups", groups).filter(group_mask.any(axis=1))

    return map_batches(
        data, route_batches, f"{data.schema.toDDL()}, groups array<bigint>"
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using much faster float math for integers when exact."""
    if (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        < 2.0**52
    ):
        return (left.astype(float) @ right.astype(float).T).astype(left.dtype)
    return left @ right.T


def _top_k_mask(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's k highest allowed scores, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return allowed
    threshold = np.partition(np.where(allowed, scores, scores.min()), -k, axis=1)[
        :, [-k]
    ]
    above = allowed & (scores > threshold)
    tied = allowed & (scores == threshold)
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1)[:, None]
    )


def _search_block(
    queries: pa.Table,
    data: pa.Table,
    space: SphericalSpace,
    routes: RoutingTable,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k rows in one data block.

    Queries are chunked in cell order and scored only against rows within range of the chunk's cells.
    """
    data = data.sort_by("vec_id")
    data_ids = data["vec_id"].to_numpy()
    data_matrix = space.matrix(data["vector"].combine_chunks())
    points = space.points(data_matrix)
    for chunk in _chunks(
        queries.sort_by("cell").to_batches(), len(data) + space.dimensions + 1
    ):
        cell_mask = np.isin(routes.cells, chunk["cell"].to_numpy())
        in_range = (
            pairwise_distances(points, space.pivots[routes.cells[cell_mask]])
            <= routes.reach[cell_mask]
        )
        if len(candidates := np.flatnonzero(in_range.any(axis=1))):
            query_ids = chunk["vec_id"].to_numpy()
            scores = _inner_products(
                space.matrix(chunk["vector"]), data_matrix[candidates]
            )
            query_idx, candidate_idx = _top_k_mask(
                scores, query_ids[:, None] != data_ids[candidates], k
            ).nonzero()
            columns = (
                query_ids[query_idx],
                data_ids[candidates[candidate_idx]],
                scores[query_idx, candidate_idx],
            )
            yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])


def _assign_block_keys(
    queries: DataFrame,
    data: DataFrame,
    routes: RoutingTable,
    queries_per_shard: int,
    rows_per_block: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``(group, share, block)`` join keys so each query-data pair in a group is compared once."""

    def partitions_per_group(df: DataFrame, rows_per_partition: int) -> Column:
        counts = np.ones(routes.groups.max() + 1, np.int64)
        for group, size in df.groupBy("group").count().collect():
            counts[group] = math.ceil(size / rows_per_partition)
        return F.get(F.lit(counts), F.col("group").cast("int"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # The input is read from materialized files, so row ids are stable across task retries.
        salt = F.xxhash64(F.monotonically_increasing_id())
        replica_ids = F.explode(F.sequence(F.lit(0), num_partitions[replica_col] - 1))
        return df.withColumn(
            salt_col, F.pmod(salt, num_partitions[salt_col])
        ).withColumn(replica_col, replica_ids)

    cell_to_group = np.zeros(routes.cells.max() + 1, np.int64)
    cell_to_group[routes.cells] = routes.groups
    queries = queries.withColumn(
        "group", F.get(F.lit(cell_to_group), F.col("cell").cast("int"))
    )
    data = data.withColumn("group", F.explode("groups")).drop("groups")
    num_partitions = {
        "share": partitions_per_group(queries, queries_per_shard),
        "block": partitions_per_group(data, rows_per_block),
    }
    return salt_and_replicate(queries, "share", "block"), salt_and_replicate(
        data, "block", "share"
    )


def _fit_spherical_space(queries: DataFrame, data: DataFrame) -> SphericalSpace:
    """Fit the space to the vectors, selecting pivots from the data rows with the lowest id hashes."""
    id_hash = F.xxhash64("vec_id") / 2.0**64
    num_rows, max_norm, min_hash = data.agg(
        F.count("*"), F.max(_l2_norm()), F.min(id_hash)
    ).first()
    dimensions = data.union(queries).agg(F.max(F.size("vector"))).first()[0]
    space = SphericalSpace(dimensions, max_norm)
    num_pivots = min(math.isqrt(num_rows), MAX_PIVOTS)
    sample_size = num_pivots * SAMPLES_PER_PIVOT
    sample = (
        data.filter(id_hash <= min_hash + 2 * sample_size / num_rows)
        .orderBy(id_hash)
        .limit(sample_size)
        .toArrow()
    )
    return space.with_pivots(
        space.matrix(sample["vector"].combine_chunks()), num_pivots
    )


def _find_candidates(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    queries_per_group: int,
    values_per_block: int,
) -> DataFrame:
    """Return ``(query_id, vec_id, score)`` for each query's top k rows in every block it searches."""
    empty_df = data.select(
        F.col("vec_id").alias("query_id"), "vec_id", F.get("vector", 0).alias("score")
    ).limit(0)
    if data.isEmpty() or queries.isEmpty():
        return empty_df
    space = _fit_spherical_space(queries, data)
    broadcast_space = data.sparkSession.sparkContext.broadcast(space)

    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = materialize_as_parquet(
        _assign_cells(queries, broadcast_space, as_queries=True), "search-queries"
    )
    radius = F.max("distance").alias("radius")
    cell_stats_df = queries.groupBy("cell").agg(F.count("*").alias("size"), radius)
    distance_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy("distance", "vec_id")
    )
    data_cells_df = _assign_cells(data, broadcast_space, as_queries=False).select(
        "vec_id", "cell", "distance"
    )
    nearest_df = data_cells_df.withColumn("nearness", distance_rank).filter(
        F.col("nearness") <= k + 1
    )
    summaries = cell_stats_df.toArrow().sort_by("cell"), nearest_df.toArrow()
    routes = plan_routes(space.pivots, *summaries, k, queries_per_group)

    schema = empty_df.toArrow().schema

    def search_cogroup(query_shard: pa.Table, block: pa.Table) -> pa.Table:
        results = _search_block(query_shard, block, broadcast_space.value, routes, k)
        return pa.Table.from_batches([batch.cast(schema) for batch in results], schema)

    routed_df = materialize_as_parquet(
        _route_to_query_groups(data, broadcast_space, routes), "search-data"
    )
    rows_per_block = max(values_per_block // (space.dimensions + 1), 1)
    left, right = _assign_block_keys(
        queries, routed_df, routes, 2 * queries_per_group, rows_per_block
    )
    join_keys = "group", "share", "block"
    return (
        left.groupBy(*join_keys)
        .cogroup(right.groupBy(*join_keys))
        .applyInArrow(search_cogroup, empty_df.schema)
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    queries_per_group: int = QUERIES_PER_GROUP,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to k highest inner products per query.

    Both DataFrames need ``vec_id`` and ``vector``; extra columns are ignored. A query never matches
    rows with its own id, and ties are broken by lowest id. Scores are exact integers if both sides
    have integer vectors, and doubles otherwise. Short or empty vectors are zero-padded.

    A row is dropped if its id, its vector or any component is null, or if its norm is non-finite or
    large enough for scores to overflow (2**31 for integers). Duplicate data rows count separately.
    Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    input_types = [
        df.schema["vector"].dataType.elementType for df in (queries, vectors)
    ]
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    valid_queries = _filter_valid_vectors(queries, element_type)
    valid_data = _filter_valid_vectors(vectors, element_type)
    candidates_df = _find_candidates(
        valid_queries, valid_data, k, queries_per_group, values_per_block
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)
