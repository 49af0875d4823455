"""Phone number normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from innflow.functions.text import WHITESPACE_CHARS, is_full_match, remove_chars

# Punctuation commonly used to separate the digits of a phone number.
SEPARATORS = "()/-."


def normalize_phone(phone: Column) -> Column:
    """Lowercase the value and remove all whitespace."""
    return remove_chars(F.lower(phone), WHITESPACE_CHARS)


def strip_separators(phone: Column) -> Column:
    """Remove whitespace and separators, keeping any ``+``."""
    return remove_chars(phone, WHITESPACE_CHARS + SEPARATORS)


def strip_separators_and_plus(phone: Column) -> Column:
    """Remove whitespace, separators and ``+``."""
    return remove_chars(phone, WHITESPACE_CHARS + SEPARATORS + "+")


def to_international_digits(
    number: Column, calling_code: Column, trunk_prefix: Column, exit_prefix: Column
) -> Column:
    """Convert a number dialed from the given region to international format, without the ``+``.

    Expects the output of ``strip_separators``. Returns null if the value is not a phone number,
    or if it is a national number and the region is unknown.
    """

    def strip_prefix(prefix: Column) -> Column:
        remainder = F.substr(number, F.length(prefix) + 1)
        return F.when((prefix != "") & number.startswith(prefix), remainder)

    with_calling_code = F.concat(
        calling_code, F.coalesce(strip_prefix(trunk_prefix), number)
    )
    return F.when(is_full_match(number, r"\+[0-9]+"), F.substr(number, F.lit(2))).when(
        is_full_match(number, "[0-9]{2,}") & calling_code.isNotNull(),
        F.coalesce(strip_prefix(exit_prefix), with_calling_code),
    )


def phone_match_key(phone: Column) -> Column:
    """Return a 7- to 16-digit number's digits as a key for record linkage, otherwise null."""
    digits = strip_separators_and_plus(phone)
    return F.when(is_full_match(digits, "[0-9]{7,16}"), digits)


def north_american_phone(phone: Column) -> Column:
    """Return the value if it is ``+1`` followed by ten characters, otherwise ``''``."""
    return F.when(phone.startswith("+1") & (F.length(phone) == 12), phone).otherwise("")
