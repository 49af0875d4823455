"""Identity resolution: clustering guest profiles that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import record
from innflow.functions.emails import is_identifying
from innflow.functions.phones import phone_match_key
from innflow.functions.text import strip_lower
from innflow.operators.components import EDGES_PER_TASK, connected_components
from innflow.operators.skew import with_group_aggregate
from innflow.workspace import materialize


def extract_identity_links(guests: DataFrame) -> DataFrame:
    """Return each id's distinct email and phone match keys across all versions, or null if none."""
    email = F.col("email")
    match_keys = F.array(
        F.when(is_identifying(email), strip_lower(email)),
        phone_match_key(F.col("phone")),
    )
    return guests.select(
        "id", F.explode_outer(F.array_compact(match_keys)).alias("link")
    ).distinct()


def build_identity_clusters(
    guests: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per id with the minimum id and size of its transitively linked cluster.

    Ids that share a match key are each connected to the smallest of them rather than pairwise, so
    a front-desk email shared by a million profiles produces only a million edges.
    """
    links = materialize(extract_identity_links(guests))
    edges = with_group_aggregate(links, "link", "right", F.min("id")).select(
        F.col("id").alias("left"), "right"
    )
    components = materialize(connected_components(edges, edges_per_task))
    cluster_stats = record(id=F.min("node"), size=F.count("*"))
    clusters = with_group_aggregate(components, "component", "cluster", cluster_stats)
    return (
        links.select("id")
        .distinct()
        .join(clusters, F.col("id") == F.col("node"), "left")
        .select(
            "id",
            F.coalesce("cluster.id", "id").alias("cluster_id"),
            F.coalesce("cluster.size", F.lit(1)).alias("cluster_size"),
        )
    )
