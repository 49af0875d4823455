"""DuckDB reference SQL for the final results of the streaming queries."""

from innflow.queries.customers_sql import CLEANSED_CTE, IS_CURRENT
from innflow.queries.feeds_sql import MESSAGES_CTE
from innflow.queries.ingest_sql import FILES_CTE
from innflow.queries.quality_sql import CHECKED_CTE, VALIDATED_COUNT_EXPR
from innflow.queries.shared_sql import (
    PRIMARY_BRANCH,
    RECORDS_CTE,
    is_contactable,
    epoch_to_date,
    field,
    format_utc,
)

STREAM_EMAIL_MESSAGES = (
    f"WITH {MESSAGES_CTE} SELECT * EXCLUDE (epoch_time) FROM messages"
)

STREAM_ENTITY_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT entity, response_id, {field("Id")} AS id, branch_code AS internal_property_code,
    {format_utc(field("CreatedUtc"))} AS created_utc, {format_utc(field("ConsumedUtc"))} AS consumed_utc,
    {format_utc(field("ClosedUtc"))} AS closed_utc
FROM records WHERE entity IN ('Companies', 'Rates', 'AccountingItems', 'Bills')
"""

STREAM_GUEST_CLEANSING = f"""
WITH {CLEANSED_CTE}
SELECT id, landed_at, full_name_clean, email_clean, blacklist,
    {format_utc("updated_utc")} AS updated_utc, {PRIMARY_BRANCH} AS internal_property_code
FROM cleansed
"""

STREAM_CURRENT_GUESTS = f"""
SELECT id, email, phone, nationality_code, updated_utc, landed_at,
    min(landed_at) OVER (PARTITION BY id) AS first_landed_at
FROM guests QUALIFY {IS_CURRENT}
"""

STREAM_QUALITY_SPLIT = f"""
WITH {CHECKED_CTE},
routed AS (
    SELECT fill_id, email, regexp_replace(
        coalesce(validation_descriptions, ''), 'distinct_values[^;]*;', '', 'g'
    ) AS row_tags
    FROM raw_rows LEFT JOIN (FROM tags WHERE db_name = 'db_web') USING (row_no)
    WHERE table_name = 'signup_forms'
)
SELECT fill_id, email, row_tags AS validation_descriptions,
    if(row_tags = '', 'clean', 'quarantine') AS destination
FROM routed
"""

STREAM_QUALITY_COUNTS = f"""
WITH {CHECKED_CTE}
SELECT {epoch_to_date("epoch_time")} AS fill_day, column_name, rule_name,
    {VALIDATED_COUNT_EXPR} AS validated_rows_count, count(*) AS total_rows_count,
    total_rows_count - validated_rows_count AS diff
FROM checked WHERE db_name = 'db_web' AND table_name = 'quiz_forms'
GROUP BY fill_day, column_name, rule_name
"""

STREAM_FORM_WINDOWS = f"""
SELECT to_timestamp(floor(epoch_time / 300) * 300) AS window_start, count(*) AS fill_count,
    count(*) FILTER (mailable) AS mailable_count,
    count(*) FILTER (mailable AND marketing_optin_2 = '1') AS opt_in_count
FROM (SELECT DISTINCT ON (fill_id) *, {is_contactable("email")} AS mailable FROM signup_forms)
GROUP BY ALL
"""

STREAM_FILE_TOTALS = f"""
WITH {FILES_CTE},
totals AS (
    SELECT table_name, count(*) AS file_count, sum(data_lines)::BIGINT AS data_lines,
        max(object_key) AS last_path
    FROM files GROUP BY table_name
)
SELECT *, row_count / nullif(data_lines, 0) AS fraction
FROM totals LEFT JOIN table_stats USING (table_name)
"""
