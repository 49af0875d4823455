"""DuckDB expressions and CTEs shared by the ``*_sql`` modules.

They are written from the job specifications and import nothing from the Spark code, so the two
implementations can be validated against each other.
"""

NOW = "TIMESTAMPTZ '2025-01-08 00:00:00+00'"
NOW_SECONDS = 1736294400

WHITESPACE_CHARS = r"\s\pZ\x0b\x{85}"

# Matches the email addresses that the feeds accept.
_FEED_EMAIL_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._+-]*[A-Za-z0-9_-]@[A-Za-z0-9][A-Za-z0-9._+-]*[A-Za-z0-9]\.[A-Za-z]+"

# Reservation states included in a sync.
BOOKING_STATES = "('Started', 'Confirmed', 'Processed', 'Canceled', 'Optional', 'Requested', 'Enquired')"


def normalize_text(expr: str) -> str:
    """Return SQL that lowercases a string and trims leading and trailing Unicode whitespace."""
    return f"lower(regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g'))"


def cleanse_text(expr: str) -> str:
    """Return SQL that applies ``normalize_text`` and nulls out too-short or placeholder values."""
    normalized = normalize_text(expr)
    return f"CASE WHEN length({normalized}) >= 2 AND NOT contains({normalized}, 'tbc') THEN {normalized} END"


def is_contactable(email: str) -> str:
    """Return a SQL predicate that checks whether the feeds accept the email address."""
    return f"regexp_full_match({email}, '{_FEED_EMAIL_PATTERN}')"


def parse_utc(expr: str) -> str:
    """Return SQL that parses an ISO 8601 UTC string to a timestamp, or null if missing or invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' "
        f"THEN try_cast(left({expr}, 19) AS TIMESTAMP) END"
    )


def between(expr: str, start: str, end: str) -> str:
    """Return a SQL predicate that checks whether a UTC string is in the date range ``[start, end)``."""
    return f"({parse_utc(expr)} >= DATE '{start}' AND {parse_utc(expr)} < DATE '{end}')"


def format_utc(expr: str) -> str:
    """Return SQL that converts a UTC string to the format stored in the warehouse."""
    return f"replace(nullif({expr}, ''), 'T', ' ')"


def epoch_to_date(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"make_timestamp({seconds} * 1000000)::DATE"


PRIMARY_BRANCH = """(
    SELECT internal_property_code FROM branches
    ORDER BY subscription NULLS LAST, internal_property_code LIMIT 1
)"""

# Defines `answers` (each response with its parsed JSON document and objects) and `records`
# (one row per object).
RECORDS_CTE = """
valid_bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS parsed FROM api_responses
),
bodies AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document FROM valid_bodies
),
answers AS (
    SELECT *, CASE WHEN json_type(json_extract(document, entity)) = 'ARRAY' THEN list_filter(
        json_extract(json_extract(document, entity), '$[*]'), lambda it: json_type(it) = 'OBJECT'
    ) END AS objects
    FROM bodies
),
records AS (
    SELECT response_id, branch_code, entity, landed_at,
        unnest(objects) AS record, generate_subscripts(objects, 1) AS position
    FROM answers WHERE http_status = 200
)"""


def field(path: str) -> str:
    """Return SQL that extracts a JSON field from a ``records`` row as a string."""
    return f"json_extract_string(record, '$.{path}')"
