"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size. A task finds the components within
its partition and labels each with one of its nodes. A node that appears in several partitions links
their labels, and these links form the smaller graph for the next iteration. Adjacency lists are
never collected, so high-degree nodes cause no skew, and a path shrinks by a constant factor in each
iteration.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import record
from innflow.operators.sizing import prepare_for_skew_join
from innflow.schemas import struct
from innflow.tasks import map_batches
from innflow.workspace import materialize

EDGES_PER_TASK = 1_000_000


def min_component_labels(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node index in each node's component. Nodes are indexed from 0."""
    root = np.arange(node_count)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
    return root


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the lowest-ranked node of its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(
        edges["low"].chunks + edges["high"].chunks
    ).combine_chunks()
    nodes = endpoints.sort().field("node").unique()
    indices = pc.index_in(endpoints.field("node"), nodes).to_numpy()
    roots = min_component_labels(
        indices[: len(edges)], indices[len(edges) :], len(nodes)
    )
    yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes.take(roots)})


def _contract_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Return each node with its partition-local labels, at most ``num_partitions`` per node.

    Nodes are ranked by hash so that a path of ascending ids does not shrink by only one edge per
    iteration.
    """
    endpoints = [
        record(rank=F.xxhash64(side), node=F.col(side)) for side in ("left", "right")
    ]
    node_type = edges.schema["left"].dataType
    partitioned = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    ).repartitionByRange(num_partitions, "low", "high")
    labelled = map_batches(
        partitioned, _label_local_components, struct(node=node_type, root=node_type)
    )
    return labelled.groupBy("node").agg(
        F.collect_set("root").alias("roots"),
        F.min_by("root", F.struct(F.xxhash64("root"), "root")).alias("component"),
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node with a ``(left, right)`` edge to another node.

    Each component is labelled with one of its nodes.
    """
    label_mappings = []
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        edges = materialize(edges.filter(F.col("left") != F.col("right")).distinct())
        edge_count = edges.count()
        if edge_count == 0:
            break
        num_partitions = max(math.ceil(edge_count / edges_per_task), min_partitions)
        contracted = materialize(_contract_edges(edges, num_partitions))
        label_mappings.append(contracted.select("node", "component"))
        if num_partitions == 1:
            break
        edges = contracted.select("component", F.explode("roots")).toDF("left", "right")
        min_partitions = 1

    components = edges.select("left", "right").toDF("node", "component").limit(0)
    for contracted in reversed(label_mappings):
        final_labels = prepare_for_skew_join(components.toDF("component", "final"))
        components = contracted.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
