"""Mix sources to target weights by balanced sampling of whole documents.

A source's sampling rate is its target divided by its size. The integer part of the rate is the
number of guaranteed copies of each document, and the fractional part is the probability of one
extra copy. The cube method samples the extra copies so that the source's word and document totals
both match their expected values, which also avoids a bias towards short or long documents.

The flight phase runs on small hash-partitioned groups within each source. Each group leaves a few
documents undecided, and these are regrouped until one group per source remains for the landing
phase. No task holds more than one group, and the result depends only on the rows and the seed.
"""

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from innflow.llm.rows import (
    ROW_KEY_COLUMNS,
    with_row_key,
    row_key,
    text_or_empty,
    join_decisions,
)
from innflow.llm.words import word_count
from innflow.operators.ordering import explode_range, with_running_totals
from innflow.operators.shaping import union_all
from innflow.operators.sizing import broadcast_if_small, prepare_for_skew_join
from innflow.tasks import ship_package
from innflow.workspace import materialize_as_parquet

MAX_EPOCHS = 3
UNITS_PER_GROUP = 1024

# Adds a non-negative ``weight`` column to a DataFrame of ``(source, source_size)``.
WeightFunction = Callable[[DataFrame], DataFrame]


def compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column that allocates ``total_share`` of the total size by ``weight``.

    Targets are capped at ``max_epochs`` times ``source_size``, and the excess is redistributed
    among the uncapped sources.
    """
    weight = F.coalesce("weight", F.lit(0))
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        budget = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _run_flight_per_group(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Run the flight phase per group and return the selected (``chance`` 1) and undecided units."""

    def sample_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in ROW_KEY_COLUMNS])
        first_key = [abs(group[name][0].as_py()) for name in ROW_KEY_COLUMNS]
        rng = np.random.default_rng([seed, level, *first_key])
        balancing_vars = group["size"].to_numpy().astype(float), np.ones(len(group))
        probs = run_flight_phase(group["chance"].to_numpy(), *balancing_vars, rng)
        if group["groups"][0].as_py() == 1:
            probs = run_landing_phase(probs, *balancing_vars, rng)
        group = group.set_column(
            group.column_names.index("chance"), "chance", pa.array(probs)
        )
        return group.filter(probs > 0)

    ship_package(units.sparkSession)
    sampled = units.groupBy("source", "group").applyInArrow(sample_group, units.schema)
    return materialize_as_parquet(sampled, "mix-flights")


def _balanced_sample(
    units: DataFrame, max_units: int, group_units: int, seed: int
) -> DataFrame:
    """Return the ``ROW_KEY_COLUMNS`` of the selected units.

    The ``source_units`` column is an upper bound on the number of undecided units per source.
    """
    selected = []
    for level in count():
        n_groups = F.ceil(F.col("source_units") / group_units)
        group_id = F.pmod(
            F.xxhash64(*ROW_KEY_COLUMNS, F.lit(seed), F.lit(level)), n_groups
        )
        group_cols = n_groups.alias("groups"), group_id.alias("group")
        units = units.select(*ROW_KEY_COLUMNS, "source", "size", "chance", *group_cols)
        sampled = _run_flight_per_group(units, seed, level)
        selected.append(sampled.filter(F.col("chance") == 1).select(*ROW_KEY_COLUMNS))
        if max_units <= group_units:
            return union_all(selected)
        max_units = math.ceil(max_units / group_units) * MAX_LANDING_UNITS
        units = sampled.filter(F.col("chance") < 1)
        units = units.withColumn("source_units", F.col("groups") * MAX_LANDING_UNITS)


def _copies_for_row() -> Column:
    """Split a unit's ``copies`` evenly across its ``rows``; ``turn`` is the 1-based row number."""
    numerator = F.col("copies") + F.col("rows") - F.col("turn")
    return F.call_function("div", numerator, F.col("rows")).cast("int")


class CorpusMix:
    """Per-document copy counts for a mix of ``total_share`` times the corpus word count.

    Null texts have size 0, and long texts are counted in full. A null source is treated as a
    separate source. Sources with no words or no weight are not sampled. Duplicate rows (same id,
    text and source) are each counted and share their copies evenly, so any number of them shifts
    the source total by less than one document. Null ids are allowed. Extra columns do not affect
    the counts.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFunction,
        total_share: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
        group_units: int = UNITS_PER_GROUP,
    ):
        if group_units < 2 * MAX_LANDING_UNITS:
            raise ValueError(
                f"groups need room for at least {2 * MAX_LANDING_UNITS} documents"
            )
        self._docs = docs
        size = word_count(text_or_empty()).alias("size")
        doc_sizes = docs.select("doc_id", *row_key("source"), "source", size)
        units = materialize_as_parquet(
            doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows")),
            "mix-units",
        )
        sources = units.groupBy("source").agg(
            F.sum(F.col("size") * F.col("rows")).alias("source_size"),
            F.count("*").alias("source_units"),
        )
        sources = compute_source_targets(
            materialize_as_parquet(weight_fn(sources), "mix-sources"),
            total_share,
            max_epochs,
        )
        max_units = sources.agg(F.max("source_units")).first()[0] or 0
        self._has_repeats = not units.filter(F.col("rows") > 1).isEmpty()

        expected_copies = F.coalesce(
            F.try_divide("target", "source_size"), F.lit(0.0)
        ) * F.col("rows")
        lookup = broadcast_if_small(sources.withColumnRenamed("source", "name"))
        units = units.join(lookup, F.col("source").eqNullSafe(F.col("name")))
        undecided_units = units.withColumn("chance", expected_copies % 1).filter(
            F.col("chance") > 0
        )
        extra_keys = _balanced_sample(undecided_units, max_units, group_units, seed)
        self._units = units.join(
            extra_keys.withColumn("extra", F.lit(1)), ROW_KEY_COLUMNS, "left"
        ).withColumn("copies", F.floor(expected_copies) + F.coalesce("extra", F.lit(0)))

    def plan(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for every row."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        exploded = explode_range(self._units, "turn", F.lit(1), F.col("rows"))
        exploded = exploded.withColumn("copies", _copies_for_row())
        return exploded.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each row with all its columns, repeated once per copy."""
        sampled = self._units.filter(F.col("copies") > 0).select(
            *ROW_KEY_COLUMNS, "rows", "copies"
        )
        keyed = with_row_key(self._docs, "source")
        is_duplicate = F.col("rows") > 1
        row_copies = join_decisions(
            keyed, prepare_for_skew_join(sampled.filter(~is_duplicate))
        )
        row_copies = row_copies.select("row", "copies")
        if self._has_repeats:
            duplicates = join_decisions(
                keyed, prepare_for_skew_join(sampled.filter(is_duplicate))
            )
            duplicates = duplicates.withColumn("unit", F.struct(*ROW_KEY_COLUMNS))
            sort_key = F.xxhash64(F.col("row").cast("string"))
            numbered = with_running_totals(
                duplicates, "unit", [sort_key], turn=F.lit(1)
            )
            row_copies = row_copies.union(
                numbered.select("row", _copies_for_row())
            ).filter("copies > 0")
        return row_copies.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).select("row.*")
