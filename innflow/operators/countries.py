"""Resolution of free-text country names to alpha-2 codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import named
from innflow.functions.text import strip_lower
from innflow.operators.sizing import broadcast_if_small, estimate_row_bytes

# Placeholder that an upstream export uses for a missing name.
MISSING_COUNTRY_NAME = "none"


def _build_exact_name_lookup(countries: DataFrame) -> DataFrame:
    names = F.explode(F.array_compact(F.array("country_name", "short_name")))
    return (
        countries.select("alpha2", names.alias("_exact_name"))
        .groupBy("_exact_name")
        .agg(F.min("alpha2").alias("_exact_code"))
    )


def _build_substring_lookup(countries: DataFrame) -> DataFrame:
    """Map each substring of a lower-cased name to the shortest-named country that contains it."""
    name = F.lower("country_name")
    match_rank = F.struct(F.length("country_name"), "alpha2")
    return (
        countries.filter(F.col("country_name") != "")
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length(name))))
        .withColumn(
            "size", F.explode(F.sequence(F.lit(1), F.length(name) - F.col("start") + 1))
        )
        .groupBy(F.substr(name, "start", "size").alias("_fragment"))
        .agg(F.min_by("alpha2", match_rank).alias("_fuzzy_code"))
    )


def resolve_country(df: DataFrame, column: str, countries: DataFrame) -> DataFrame:
    """Add ``alpha2`` and ``match_kind`` by exact name match, falling back to a substring match.

    The shortest name containing the text is used. A "contains" condition would require a cross
    join, so the names' substrings are indexed instead, which makes both steps hash lookups.
    """
    name_length = F.length(F.lower("country_name")).cast("bigint")
    row_bytes = estimate_row_bytes("alpha2", "country_name", "short_name")
    exact_bytes, substring_bytes = countries.agg(
        F.sum(row_bytes * 2),
        F.sum(row_bytes * name_length * (name_length + 1) / 2).cast("bigint"),
    ).first()
    exact_lookup = broadcast_if_small(_build_exact_name_lookup(countries), exact_bytes)
    substrings = _build_substring_lookup(countries).filter(
        F.col("_fragment") != MISSING_COUNTRY_NAME
    )
    fuzzy_lookup = broadcast_if_small(substrings, substring_bytes)

    match_kind = (
        F.when(F.col("_exact_code").isNotNull(), "exact")
        .when(F.col("_fuzzy_code").isNotNull(), "fuzzy")
        .otherwise("none")
    )
    country_code = F.upper(F.coalesce("_exact_code", "_fuzzy_code"))
    return (
        df.join(exact_lookup, named(column) == F.col("_exact_name"), "left")
        .join(fuzzy_lookup, strip_lower(named(column)) == F.col("_fragment"), "left")
        .withColumns({"alpha2": country_code, "match_kind": match_kind})
        .drop(*exact_lookup.columns, *fuzzy_lookup.columns)
    )
