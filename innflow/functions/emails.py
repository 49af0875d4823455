"""Email address validation, normalization and derived values.

The three validation patterns differ on purpose: the quality rule is strict about the top-level
domain and rejects ``+``, the feeds accept what the delivery services accept, and customer cleansing
only checks that a value starts with an address. Repeated groups use possessive quantifiers to
avoid backtracking and stack overflows on very long values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from innflow.functions.columns import is_true
from innflow.functions.text import PLACEHOLDER, is_full_match, scrub, strip_lower

# Pattern for the valid_email quality rule.
QUALITY_EMAIL_PATTERN = r"[A-Za-z0-9_.-]+@(?:[A-Za-z0-9_-]++\.)++[A-Za-z0-9_-]{2,4}"

# Pattern for the email and SMS feeds.
CONTACT_EMAIL_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._+-]*[A-Za-z0-9_-]@[A-Za-z0-9][A-Za-z0-9._+-]*[A-Za-z0-9]\.[A-Za-z]+"

# RFC 5322 address grammar, lowercase only.
_ATOM = r"[a-z0-9!#$%&'*+/=?^_`{|}~-]++"
_QUOTED_STRING = r'"(?:[!#-\[\]-~]|\\[ -~])*+"'
_DOMAIN_LABEL = r"[a-z0-9]++(?:-++[a-z0-9]++)*+"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_LOCAL_PART = rf"(?:{_ATOM}(?:\.{_ATOM})*+|{_QUOTED_STRING})"
# Trailing text is allowed, so matching the first character of the second label is enough.
_DOMAIN_START = rf"(?:{_DOMAIN_LABEL}\.[a-z0-9]|\[{_OCTET}(?:\.{_OCTET}){{3}}\])"

# Booking sites mask a guest's real address with a relay address whose domain has this prefix.
RELAY_EMAIL_MARKER = "@guest"

# Stray characters to trim from both ends of an address, in this order.
EMAIL_TRIM_CHARS = ".;*#"


def is_quality_address(email: Column) -> Column:
    """Return whether the value passes the ``valid_email`` quality rule."""
    return is_full_match(email, QUALITY_EMAIL_PATTERN)


def is_contactable(email: Column) -> Column:
    """Return whether the value is valid for the outbound feeds without further cleaning."""
    return is_full_match(email, CONTACT_EMAIL_PATTERN)


def starts_with_address(email: Column) -> Column:
    """Return whether a lowercase value starts with a well-formed address. Never null."""
    return is_true(email.rlike(rf"\A{_LOCAL_PART}@{_DOMAIN_START}"))


def is_relay(email: Column) -> Column:
    """Return whether the value is a booking site's relay address. Case-sensitive."""
    return email.contains(RELAY_EMAIL_MARKER)


def masked(email: Column) -> Column:
    """Clean the address with ``scrub``, returning null for relay addresses."""
    return F.when(~is_relay(email), scrub(email))


def tidied(email: Column) -> Column:
    """Lowercase the address, trim whitespace, then trim each of ``EMAIL_TRIM_CHARS`` in order."""
    address = strip_lower(email)
    for char in EMAIL_TRIM_CHARS:
        address = F.btrim(address, F.lit(char))
    return address


def is_usable_email(email: Column) -> Column:
    """Return whether the normalized address is contactable and not a relay or placeholder."""
    address = strip_lower(email)
    return ~is_relay(email) & ~address.contains(PLACEHOLDER) & is_contactable(address)


def is_identifying(email: Column) -> Column:
    """Return whether the address is a valid match key: usable and not a relay, ignoring case."""
    return is_usable_email(email) & ~is_relay(F.lower(email))


def email_uuid(address: Column) -> Column:
    """Return the MD5 hash of the address in UUID format. No version bits are set."""
    return F.regexp_replace(
        F.md5(address), r"\A(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
