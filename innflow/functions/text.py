"""Normalization and matching of free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from innflow.functions.columns import is_true

# The characters with the Unicode property White_Space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder that front desk staff enter for a value that is "to be confirmed".
PLACEHOLDER = "tbc"

MIN_MEANINGFUL_LENGTH = 2


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the whole string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_lower(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing Unicode whitespace."""
    return F.lower(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def trim_lower(text: Column) -> Column:
    """Lowercase the text and trim ASCII spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(text))


def scrub(text: Column) -> Column:
    """Apply ``strip_lower``. Returns null if the result is too short or contains a placeholder."""
    value = strip_lower(text)
    return F.when(
        (F.length(value) >= MIN_MEANINGFUL_LENGTH) & ~value.contains(PLACEHOLDER), value
    )


def remove_chars(text: Column, chars: str) -> Column:
    """Remove all occurrences of the given characters from ``text``."""
    return F.translate(text, chars, "")


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def any_contains(texts: Column, substring: str) -> Column:
    """Return whether any element of the array contains ``substring``. Never null."""
    return is_true(F.exists(texts, lambda text: text.contains(substring)))


def concat_sorted_distinct(values: Column) -> Column:
    """Aggregate a low-cardinality column's distinct values into a sorted, comma-joined string."""
    return F.array_join(F.sort_array(F.collect_set(values)), ",")
