"""DuckDB SQL reference implementations of the customer queries."""

from innflow.queries.shared_sql import (
    NOW,
    PRIMARY_BRANCH,
    WHITESPACE_CHARS,
    is_contactable,
    cleanse_text,
    format_utc,
    normalize_text,
    parse_utc,
)

_ATOM_PATTERN = "[a-z0-9!#$%&''*+/=?^_`{|}~-]+"
_DOMAIN_LABEL_PATTERN = "([a-z0-9]+-+)*[a-z0-9]+"
_IPV4_OCTET_PATTERN = r"(\d|[1-9]\d|1\d\d|2[0-4]\d|25[0-5])"
_EMAIL_PATTERN = (
    rf'^({_ATOM_PATTERN}(\.{_ATOM_PATTERN})*|"[^[:^graph:]"\\]*")'
    rf"@({_DOMAIN_LABEL_PATTERN}(\.{_DOMAIN_LABEL_PATTERN})+|\[{_IPV4_OCTET_PATTERN}(\.{_IPV4_OCTET_PATTERN}){{3}}\])"
)


def _any_item_contains(array_expr: str, substring: str) -> str:
    return f"coalesce(len(list_filter({array_expr}, lambda it: contains(it, '{substring}'))) > 0, false)"


# Defines the `cleansed` CTE: guest rows with all derived columns. `tidy_email` is the normalized email.
CLEANSED_CTE = rf"""
texts AS (
    SELECT *, {cleanse_text("first_name")} AS first_name_clean,
        {cleanse_text("last_name")} AS last_name_clean,
        trim(trim(trim(trim({normalize_text("email")}, '.'), ';'), '*'), '#') AS tidy_email,
        CASE WHEN NOT contains(email, '@guest') THEN {cleanse_text("email")} END AS email_clean,
        regexp_replace(lower(phone), '[{WHITESPACE_CHARS}]', '', 'g') AS compact,
        regexp_replace(compact, '[()/.-]', '', 'g') AS bare
    FROM guests
),
dialled AS (
    SELECT texts.*, CASE
        WHEN regexp_full_match(bare, '\+\d+') THEN bare[2:]
        WHEN NOT regexp_full_match(bare, '\d\d+') OR alpha2 IS NULL THEN NULL
        WHEN exit_prefix <> '' AND starts_with(bare, exit_prefix)
            THEN bare[length(exit_prefix) + 1:]
        WHEN trunk_prefix <> '' AND starts_with(bare, trunk_prefix)
            THEN calling_code || bare[length(trunk_prefix) + 1:]
        ELSE calling_code || bare END AS digits
    FROM texts LEFT JOIN countries ON nationality_code = alpha2
),
prefixes AS (SELECT alpha2, unnest(number_prefixes, recursive := true) FROM countries),
placed AS (
    SELECT digits, prefix, alpha2, is_mobile
    FROM (SELECT DISTINCT digits FROM dialled)
    JOIN prefixes ON prefix <> '' AND starts_with(digits, prefix)
    QUALIFY row_number() OVER (
        PARTITION BY digits ORDER BY length(prefix) DESC, alpha2, coalesce(is_mobile, false)
    ) = 1
),
cleansed AS (
    SELECT dialled.*,
        coalesce(first_name_clean || ' ' || last_name_clean, first_name_clean, last_name_clean)
            AS full_name_clean,
        coalesce(string_split(lower(email), '@')[2], '') AS email_domain,
        right(tidy_email, 3) AS mail_domain_country,
        string_split(email_clean, '.')[-1] AS email_tld,
        coalesce(regexp_matches(email_clean, '{_EMAIL_PATTERN}'), false) AS email_valid,
        '"' || phone || '"' AS phone_raw,
        coalesce('+' || digits, compact) AS phone_standard,
        regexp_replace(phone_standard, '[+()/.-]', '', 'g') AS unpunctuated,
        CASE WHEN length(unpunctuated) >= 2 THEN unpunctuated END AS phone_clean,
        coalesce(regexp_full_match(phone_clean, '\d{{2,16}}'), false) AS phone_valid,
        prefix AS matched_prefix, alpha2 AS phone_inferred_country_alpha2,
        coalesce(is_mobile, false) AS phone_is_mobile,
        {_any_item_contains("classifications", "Blacklist")}::INT AS blacklist,
        {_any_item_contains("guest_options", "SendMarketingEmails")}::INT AS send_marketing_emails
    FROM dialled LEFT JOIN placed USING (digits)
)"""

IS_CURRENT = f"""row_number() OVER (
    PARTITION BY id ORDER BY {parse_utc("updated_utc")} DESC NULLS LAST, landed_at DESC
) = 1"""

_CURRENT_PROFILES_CTE = (
    f"{CLEANSED_CTE}, profiles AS (SELECT * FROM cleansed QUALIFY {IS_CURRENT})"
)

_IS_IDENTIFYING_EMAIL = f"""(
    NOT contains(link, '@guest') AND NOT contains(link, 'tbc') AND {is_contactable("link")}
)"""

CUSTOMER_LOAD = f"""
WITH {CLEANSED_CTE}
SELECT id, landed_at, first_name_clean, last_name_clean, full_name_clean, tidy_email AS email,
    email_clean, email_domain, mail_domain_country, email_tld, email_valid, phone_raw, phone_clean,
    phone_valid, phone_inferred_country_alpha2, phone_is_mobile, blacklist, send_marketing_emails,
    {PRIMARY_BRANCH} AS internal_property_code, {NOW} AS insert_timestamp,
    {format_utc("created_utc")} AS created_utc, {format_utc("updated_utc")} AS updated_utc
FROM cleansed
"""

CLEAN_GUEST_NAMES = f"""
WITH {CLEANSED_CTE}
SELECT id, landed_at, first_name_clean, last_name_clean, full_name_clean FROM cleansed
"""

CLEAN_GUEST_EMAILS = f"""
WITH {CLEANSED_CTE}
SELECT id, landed_at, tidy_email AS email, email_clean, email_domain, mail_domain_country, email_tld
FROM cleansed
"""

VALIDATE_GUEST_EMAILS = f"""
WITH {CLEANSED_CTE} SELECT id, landed_at, email_clean, email_valid FROM cleansed
"""

STANDARDIZE_PHONES = f"""
WITH {CLEANSED_CTE}
SELECT id, landed_at, phone_raw, phone_standard, phone_clean, phone_valid FROM cleansed
"""

ENRICH_PHONES = f"""
WITH {CLEANSED_CTE}
SELECT id, landed_at, matched_prefix, phone_inferred_country_alpha2, phone_is_mobile FROM cleansed
"""

GUEST_MEMBERSHIP_FLAGS = f"""
WITH {CLEANSED_CTE} SELECT id, landed_at, blacklist, send_marketing_emails FROM cleansed
"""

RESOLVE_COUNTRY_NAMES = f"""
WITH written AS (
    SELECT id, landed_at, address.country_name AS given, {normalize_text("given")} AS wanted FROM guests
),
matched AS (
    SELECT *,
        (SELECT min(alpha2) FROM countries WHERE given IN (country_name, short_name)) AS exact,
        (
            SELECT first(alpha2 ORDER BY length(country_name), alpha2) FROM countries
            WHERE wanted NOT IN ('', 'none') AND contains(lower(country_name), wanted)
        ) AS fuzzy
    FROM written
)
SELECT id, landed_at, given AS country_name, upper(coalesce(exact, fuzzy)) AS alpha2,
    CASE WHEN exact IS NOT NULL THEN 'exact' WHEN fuzzy IS NOT NULL THEN 'fuzzy' ELSE 'none' END
        AS match_kind
FROM matched
"""

FLATTEN_GUESTS = """
SELECT id, landed_at, classifications, address.line1 AS address_line1, address.city AS address_city,
    address.country_name AS address_country_name, address.geo AS address_geo
FROM guests
"""

MARKETABLE_GUESTS = f"""
WITH {_CURRENT_PROFILES_CTE}
SELECT email_clean, min(id) FILTER (send_marketing_emails = 1) AS guest_id,
    count(*) FILTER (send_marketing_emails = 1) AS guest_count
FROM profiles WHERE {is_contactable("email_clean")}
GROUP BY email_clean HAVING guest_count > 0 AND max(blacklist) = 0
"""

CONTACT_QUALITY_BY_BRANCH = f"""
WITH {_CURRENT_PROFILES_CTE},
booked AS (
    SELECT branch_code, profiles.*
    FROM (SELECT DISTINCT branch_code, customer_id FROM reservations)
    JOIN profiles ON customer_id = id
)
SELECT internal_property_code, count(id) AS guest_count,
    count(*) FILTER (contains(email, '@guest')) AS relay_count,
    count(*) FILTER ({is_contactable("email_clean")}) AS usable_count,
    count(*) FILTER (send_marketing_emails = 1) AS opted_in_count,
    usable_count / nullif(guest_count, 0) AS usable_share
FROM branches LEFT JOIN booked ON branch_code = internal_property_code
GROUP BY internal_property_code
"""

COMBINE_CUSTOMER_SOURCES = f"""
WITH everyone AS (
    SELECT *, {normalize_text("email")} AS link, {cleanse_text("first_name")} AS name FROM (
        SELECT email, first_name, landed_at AS arrived, id FROM guests
        UNION ALL BY NAME
        SELECT email, first_name, received_at AS arrived, fill_id AS signup FROM signup_forms
        UNION ALL BY NAME SELECT email, received_at AS arrived, fill_id AS quiz FROM quiz_forms
    )
)
SELECT link AS email_clean,
    first(name ORDER BY arrived DESC, name) FILTER (name IS NOT NULL) AS firstname_clean,
    count(DISTINCT id) AS guest_count, count(DISTINCT signup) AS signup_count,
    count(DISTINCT quiz) AS quiz_count, min(arrived) AS first_seen, max(arrived) AS last_seen
FROM everyone WHERE {_IS_IDENTIFYING_EMAIL} GROUP BY link
"""

GUEST_IDENTITY_CLUSTERS = rf"""
WITH RECURSIVE links AS (
    SELECT id, {normalize_text("email")} AS link FROM guests WHERE {_IS_IDENTIFYING_EMAIL}
    UNION
    SELECT id, regexp_replace(phone, '[{WHITESPACE_CHARS}+()/.-]', '', 'g') AS link FROM guests
    WHERE regexp_full_match(link, '\d{{7,16}}')
),
spokes AS (SELECT id, min(id) OVER (PARTITION BY link) AS hub FROM links),
edges(source, target) AS (SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes),
reached(id, origin) AS (
    SELECT id, id FROM guests
    UNION
    SELECT target, origin FROM reached JOIN edges ON id = source WHERE origin < target
),
clusters AS (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""

NAME_GENDER_LOOKUP = f"""
SELECT given_name AS name_lowercase, gender FROM given_names
WHERE gender IS NOT NULL AND length(given_name) <= 19
    AND given_name IN (SELECT {cleanse_text("first_name")} FROM guests)
"""

CUSTOMER_TABLE_WITH_GENDER = f"""
SELECT email_clean, firstname_clean, gender, guest_count = 0 AS form_only
FROM ({COMBINE_CUSTOMER_SOURCES})
LEFT JOIN (FROM given_names WHERE length(given_name) < 20) ON given_name = firstname_clean
"""
