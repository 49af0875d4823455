"""DuckDB reference SQL for the data-quality queries."""

from innflow.queries.shared_sql import NOW, NOW_SECONDS, BOOKING_STATES, is_contactable

_EMAIL_PATTERN = r"[A-Za-z0-9_.-]+@([A-Za-z0-9_-]+\.)+[A-Za-z0-9_-]{2,4}"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z?)?"

_IS_DATE = f"""(
    regexp_full_match(cell, '{_DATE_PATTERN}') AND cell >= '0001'
    AND try_cast(left(cell, 10) AS DATE) IS NOT NULL
)"""

_PASSES_RULE = f"""coalesce(CASE rule_name
    WHEN 'valid_hash_sha256' THEN regexp_full_match(cell, '[0-9a-f]{{64}}')
    WHEN 'valid_hash_sha1' THEN regexp_full_match(cell, '[0-9a-f]{{40}}')
    WHEN 'valid_hash_sha1_digits_appended'
        THEN regexp_full_match(cell, '[A-Fa-f0-9]{{40}}_[0-9]{{5,6}}')
    WHEN 'valid_email' THEN regexp_full_match(cell, '{_EMAIL_PATTERN}')
    WHEN 'valid_numbers_only' THEN regexp_full_match(cell, '[0-9]+')
    WHEN 'valid_text_only' THEN regexp_full_match(cell, '[A-Za-z]*')
    WHEN 'valid_is_not_null' THEN cell IS NOT NULL
    WHEN 'valid_length' THEN length(cell) > rule_param
    WHEN 'valid_date_format' THEN {_IS_DATE}
END, false)"""

VALIDATED_COUNT_EXPR = """CASE WHEN rule_name = 'distinct_values' THEN count(DISTINCT cell)
    ELSE count(*) FILTER (passes) END"""

# Defines the `rules`, `checked` (one row per rule and table row) and `tagged` (one row per
# table row) CTEs.
CHECKED_CTE = f"""
rules AS (SELECT DISTINCT * FROM rule_config),
raw_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT 'guests' AS table_name, landed_at AS arrived, to_json(t) AS cells, * FROM guests t
        UNION ALL BY NAME SELECT 'reservations' AS table_name, landed_at AS arrived,
            to_json(t) AS cells FROM reservations t
        UNION ALL BY NAME SELECT 'signup_forms' AS table_name, received_at AS arrived,
            to_json(t) AS cells, * FROM signup_forms t
        UNION ALL BY NAME SELECT 'quiz_forms' AS table_name, received_at AS arrived,
            to_json(t) AS cells, * FROM quiz_forms t
    )
),
checked AS (
    SELECT *, {_PASSES_RULE} AS passes,
        count(*) OVER (PARTITION BY db_name, table_name, column_name, rule_name, cell) AS copies
    FROM (
        SELECT rules.*, row_no, arrived, epoch_time, json_extract_string(cells, column_name) AS cell
        FROM rules JOIN raw_rows USING (table_name)
    )
),
tags AS (
    SELECT db_name, row_no, coalesce(
        string_agg(rule_name || '(' || column_name || ');', '' ORDER BY column_name, rule_name)
        FILTER (CASE WHEN cell IS NULL THEN rule_name = 'valid_is_not_null'
            WHEN rule_name = 'distinct_values' THEN copies > 1 ELSE NOT passes END),
        '') AS validation_descriptions
    FROM checked GROUP BY ALL
),
tagged AS (SELECT * FROM tags JOIN raw_rows USING (row_no))"""

QUALITY_RUN = f"""
WITH {CHECKED_CTE},
counts AS (
    SELECT db_name, table_name, column_name, rule_name, {VALIDATED_COUNT_EXPR} AS valid, count(row_no) AS total
    FROM rules LEFT JOIN checked USING (db_name, table_name, column_name, rule_name)
    GROUP BY db_name, table_name, column_name, rule_name
),
quarantines AS (
    SELECT db_name, table_name, count(*) AS bad FROM tagged
    WHERE validation_descriptions <> '' GROUP BY ALL
)
SELECT db_name, table_name, column_name || '_' || rule_name AS column_name, rule_name,
    valid AS validated_rows_count, total AS total_rows_count, total - valid AS diff,
    {NOW_SECONDS}::BIGINT AS report_time,
    coalesce(bad, 0) AS quarantined_rows, total - coalesce(bad, 0) AS clean_rows
FROM counts LEFT JOIN quarantines USING (db_name, table_name)
"""

QUALITY_QUARANTINE_ROWS = f"""
WITH {CHECKED_CTE}
SELECT id, landed_at, first_name, email, birth_date, loyalty_code, validation_descriptions
FROM tagged WHERE db_name = 'db_hotel' AND table_name = 'guests' AND validation_descriptions <> ''
"""

QUALITY_CLEAN_ROWS = f"""
WITH {CHECKED_CTE}
SELECT fill_id, email, phone_number, marketing_consent, sms_opt_in, is_unsubscribed, session_key,
    epoch_time, received_at, '' AS validation_descriptions
FROM raw_rows WHERE table_name = 'quiz_forms' AND row_no NOT IN (
    SELECT row_no FROM tags WHERE db_name = 'db_web' AND validation_descriptions <> ''
)
"""

QUALITY_DAILY_REPORT = f"""
WITH {CHECKED_CTE},
seen AS (SELECT * FROM checked WHERE arrived < {NOW}),
counts AS (
    SELECT db_name, table_name, column_name, rule_name, {VALIDATED_COUNT_EXPR} AS valid, count(row_no) AS total
    FROM rules LEFT JOIN seen USING (db_name, table_name, column_name, rule_name)
    GROUP BY db_name, table_name, column_name, rule_name
)
SELECT db_name, table_name, column_name || '_' || rule_name AS column_name, rule_name,
    format('{{:,}}', valid) AS validated_rows_count, format('{{:,}}', total) AS total_rows_count,
    format('{{:,}}', total - valid) AS diff
FROM counts
"""

QUALITY_HISTORY = f"""
WITH {CHECKED_CTE},
days AS (SELECT DATE '2024-12-09' + n::INT AS report_day FROM range(31) t(n)),
seen AS (SELECT * FROM days JOIN checked ON epoch_us(arrived) < epoch_us(report_day)),
counts AS (
    SELECT db_name, table_name, column_name, rule_name, report_day,
        {VALIDATED_COUNT_EXPR} AS validated_rows_count, count(row_no) AS total_rows_count
    FROM (FROM rules, days)
    LEFT JOIN seen USING (db_name, table_name, column_name, rule_name, report_day)
    GROUP BY db_name, table_name, column_name, rule_name, report_day
),
rates AS (SELECT *, validated_rows_count / nullif(total_rows_count, 0) AS pass_rate FROM counts)
SELECT *, lag(pass_rate) OVER (
    PARTITION BY db_name, table_name, column_name, rule_name ORDER BY report_day
) AS previous_rate
FROM rates
"""

QUALITY_VIOLATION_PATTERNS = f"""
WITH {CHECKED_CTE}
SELECT db_name, table_name, validation_descriptions, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY db_name, table_name) AS row_share
FROM tagged GROUP BY db_name, table_name, validation_descriptions
"""

QUALITY_CUSTOM_RULE = f"""
WITH tested AS (
    SELECT booking_state IN {BOOKING_STATES} AS state, adult_count BETWEEN 1 AND 3 AS party,
        customer_id IS NOT NULL AS customer
    FROM reservations
),
counts(rule_name, name, valid, total, tagged) AS (
    SELECT 'valid_state', 'booking_state',
        count(*) FILTER (state), count(*), count(*) FILTER (NOT state) FROM tested
    UNION ALL SELECT 'valid_party_size', 'adult_count',
        count(*) FILTER (party), count(*), count(*) FILTER (NOT party) FROM tested
    UNION ALL SELECT 'valid_is_not_null', 'customer_id',
        count(*) FILTER (customer), count(*), count(*) FILTER (NOT customer) FROM tested
)
SELECT rule_name, name || '_' || rule_name AS column_name, valid AS validated_rows_count,
    total AS total_rows_count, total - valid AS diff, tagged AS tagged_rows,
    (SELECT count(*) FROM tested WHERE NOT (state AND party AND customer)) AS quarantined_rows
FROM counts
"""

_TEXT_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, cells,
        json_extract_string(cells, column_name) AS cell
    FROM (DESCRIBE {table}) LEFT JOIN (SELECT to_json(t) AS cells FROM {table} t) ON true
    WHERE column_type = 'VARCHAR'"""
    for table in ("guests", "reservations", "signup_forms", "quiz_forms")
)

QUALITY_SUGGEST_RULES = f"""
WITH candidates AS (
    SELECT NULL::INT AS rule_param, unnest([
        'valid_hash_sha256', 'valid_hash_sha1', 'valid_hash_sha1_digits_appended', 'valid_email',
        'valid_numbers_only', 'valid_text_only', 'valid_is_not_null', 'valid_date_format'
    ]) AS rule_name
),
counts AS (
    SELECT table_name, column_name, rule_name,
        count(cells) FILTER (cell IS NOT NULL OR rule_name = 'valid_is_not_null') AS tested_count,
        count(*) FILTER ({_PASSES_RULE}) AS passed_count
    FROM ({_TEXT_CELLS}), candidates GROUP BY table_name, column_name, rule_name
),
in_use AS (SELECT DISTINCT table_name, column_name, rule_name, true AS found FROM rule_config)
SELECT counts.*, found IS NOT NULL AS configured,
    found IS NULL AND tested_count > 0 AND passed_count * 20 >= tested_count * 19 AS suggested
FROM counts LEFT JOIN in_use USING (table_name, column_name, rule_name)
"""

CHECK_HASH_FORMATS = f"""
WITH hashes(table_name, fill_id, column_name, rule_name, cell) AS (
    SELECT 'signup_forms', fill_id, 'account_hash', 'valid_hash_sha256', account_hash
    FROM signup_forms
    UNION ALL SELECT 'signup_forms', fill_id, 'device_hash', 'valid_hash_sha1', device_hash
    FROM signup_forms
    UNION ALL
    SELECT 'quiz_forms', fill_id, 'session_key', 'valid_hash_sha1_digits_appended', session_key
    FROM quiz_forms
)
SELECT table_name, fill_id, column_name, rule_name, cell AS bad_value
FROM (SELECT *, 0 AS rule_param FROM hashes) WHERE cell IS NOT NULL AND NOT {_PASSES_RULE}
"""

CHECK_DATE_TEXT = f"""
SELECT cell AS birth_date, row_count, {_IS_DATE} AS is_valid,
    CASE WHEN {_IS_DATE} THEN timezone('UTC', try_cast(left(rtrim(cell, 'Z'), 26) AS TIMESTAMP))
    END AS parsed_at
FROM (SELECT birth_date AS cell, count(*) AS row_count FROM guests GROUP BY ALL)
WHERE cell IS NOT NULL
"""

FLAG_DUPLICATE_VALUES = """
SELECT id, landed_at,
    email, count(email) OVER (PARTITION BY email) AS email_copies,
    email_copies > 1 AS email_duplicate,
    loyalty_code, count(loyalty_code) OVER (PARTITION BY loyalty_code) AS loyalty_copies,
    loyalty_copies > 1 AS loyalty_duplicate
FROM guests
"""

EMAIL_GRAMMAR_AGREEMENT = f"""
SELECT table_name, coalesce(regexp_full_match(email, '{_EMAIL_PATTERN}'), false) AS quality_ok,
    coalesce({is_contactable("email")}, false) AS contact_ok,
    count(*) AS row_count, count(DISTINCT email) AS address_count
FROM (
    SELECT 'guests' AS table_name, email FROM guests
    UNION ALL SELECT 'signup_forms', email FROM signup_forms
    UNION ALL SELECT 'quiz_forms', email FROM quiz_forms
)
GROUP BY ALL
"""
