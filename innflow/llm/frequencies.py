"""Approximate top-k selection from a frequency table, without a global sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BANDS_PER_DOUBLING = 8


def select_most_frequent(
    df: DataFrame, frequency_col: Column | str, limit: int
) -> DataFrame:
    """Return at most ``limit`` rows with the highest frequencies, which must be positive.

    Rows are bucketed into log-scale frequency bands, and only complete bands are returned.
    """
    band = F.floor(F.log2(frequency_col) * _BANDS_PER_DOUBLING)
    # Safe to collect: frequencies derived from 64-bit counts span at most about a thousand bands.
    for band_id, row_count in sorted(df.groupBy(band).count().collect(), reverse=True):
        limit -= row_count
        if limit < 0:
            return df.filter(band > band_id)
    return df
