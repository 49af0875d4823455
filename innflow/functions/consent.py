"""Parse consent values from forms and guest profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from innflow.functions.text import any_contains, trim_lower

GIVEN, REFUSED = "1", "0"

# Recognized answers to a free-text consent question.
TRUTHY_VALUES = ("true", "yes", "1")
FALSY_VALUES = ("false", "no", "0")

# Flags in a guest profile's classifications and options arrays.
BLACKLIST_OPTION = "Blacklist"
MARKETING_OPTION = "SendMarketingEmails"


def is_ticked(checkbox: Column) -> Column:
    """Return whether a form checkbox is checked. Never null."""
    return checkbox.eqNullSafe(GIVEN)


def normalize_consent(answer: Column) -> Column:
    """Normalize a free-text answer to ``'1'`` or ``'0'``, or null if it is unrecognized."""
    normalized = trim_lower(answer)
    return F.when(normalized.isin(*TRUTHY_VALUES), GIVEN).when(
        normalized.isin(*FALSY_VALUES), REFUSED
    )


def is_blacklisted(classifications: Column) -> Column:
    """Return whether any classification contains the blacklist flag. Never null."""
    return any_contains(classifications, BLACKLIST_OPTION)


def has_marketing_consent(options: Column) -> Column:
    """Return whether the profile's options include a marketing email opt-in. Never null."""
    return any_contains(options, MARKETING_OPTION)
