"""Standardize phone numbers and infer their country by joining with a dial plan."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.functions import phones
from innflow.functions.columns import is_true, record
from innflow.functions.text import MIN_MEANINGFUL_LENGTH, is_full_match
from innflow.operators.sizing import (
    broadcast_if_small,
    collect_config,
    estimate_row_bytes,
)


class DialPlan:
    """Lookup tables derived from ``countries``, each size-checked once for broadcasting."""

    def __init__(self, countries: DataFrame):
        self._countries = countries

    @cached_property
    def regions(self) -> DataFrame:
        """The dialing rules of each country, in the ``_region`` struct."""
        region = F.struct("alpha2", "calling_code", "trunk_prefix", "exit_prefix")
        return broadcast_if_small(self._countries.select(region.alias("_region")))

    @cached_property
    def _listed_prefixes(self) -> DataFrame:
        exploded = self._countries.select("alpha2", F.inline("number_prefixes"))
        return exploded.filter(F.col("prefix") != "")

    @cached_property
    def prefix_sizes(self) -> dict[int, int]:
        """The estimated total size in bytes of the prefix rows, keyed by prefix length."""
        bytes_by_length = self._listed_prefixes.groupBy(F.length("prefix")).agg(
            F.sum(estimate_row_bytes("*"))
        )
        return dict(collect_config(bytes_by_length, "prefix lengths"))

    @cached_property
    def prefixes(self) -> DataFrame:
        """The deduplicated prefixes, in the ``_owner`` struct.

        Ties are broken by the lowest ``alpha2`` code, then by preferring fixed-line over mobile.
        """
        prefix_info = record(
            prefix=F.col("prefix"),
            alpha2=F.col("alpha2"),
            is_mobile=is_true(F.col("is_mobile")),
        )
        deduplicated = self._listed_prefixes.groupBy("prefix").agg(
            F.min(prefix_info).alias("_owner")
        )
        return broadcast_if_small(
            deduplicated.select("_owner"), sum(self.prefix_sizes.values())
        )


def standardize_phones(df: DataFrame, dial_plan: DialPlan) -> DataFrame:
    """Parse ``phone`` using the dialing rules of the country in ``nationality_code``.

    Adds ``phone_digits``, the international number or null, and ``phone_standard``, which is that
    number prefixed with ``+``, falling back to the lowercased input with whitespace removed.
    """
    digits = phones.to_international_digits(
        F.col("_bare"),
        F.col("_region.calling_code"),
        F.col("_region.trunk_prefix"),
        F.col("_region.exit_prefix"),
    )
    standardized = F.coalesce(
        F.concat(F.lit("+"), "phone_digits"), phones.normalize_phone(F.col("phone"))
    )
    return (
        df.withColumn("_bare", phones.strip_separators(F.col("phone")))
        .join(
            dial_plan.regions,
            F.col("nationality_code") == F.col("_region.alpha2"),
            "left",
        )
        .withColumn("phone_digits", digits)
        .withColumn("phone_standard", standardized)
        .drop("_bare", "_region")
    )


def clean_phones(df: DataFrame) -> DataFrame:
    """Add ``phone_raw`` (the original value in quotes), ``phone_clean`` and ``phone_valid``."""
    cleaned = phones.strip_separators_and_plus(F.col("phone_standard"))
    return df.withColumns(
        {
            "phone_raw": F.concat(F.lit('"'), "phone", F.lit('"')),
            "phone_clean": F.when(F.length(cleaned) >= MIN_MEANINGFUL_LENGTH, cleaned),
            "phone_valid": is_true(is_full_match(cleaned, "[0-9]{2,16}")),
        }
    )


def enrich_phones(df: DataFrame, dial_plan: DialPlan) -> DataFrame:
    """Add the longest prefix match for ``phone_digits``, with its country and mobile flag.

    Uses one hash join on the same lookup table per prefix length, which avoids comparing each row
    with every prefix.
    """
    match_columns = []
    for length in sorted(dial_plan.prefix_sizes, reverse=True):
        match_column = f"_owner{length}"
        join_condition = F.substring("phone_digits", 1, length) == F.col(
            f"{match_column}.prefix"
        )
        df = df.join(dial_plan.prefixes.toDF(match_column), join_condition, "left")
        match_columns.append(match_column)
    null_match = F.lit(None).cast(dial_plan.prefixes.schema["_owner"].dataType)
    longest_match = F.coalesce(*match_columns, null_match)
    return df.withColumns(
        {
            "matched_prefix": longest_match["prefix"],
            "phone_inferred_country_alpha2": longest_match["alpha2"],
            "phone_is_mobile": is_true(longest_match["is_mobile"]),
        }
    ).drop(*match_columns)
