"""DuckDB reference SQL for the entity sync queries."""

from innflow.queries.shared_sql import (
    NOW,
    NOW_SECONDS,
    PRIMARY_BRANCH,
    RECORDS_CTE,
    BOOKING_STATES,
    between,
    field,
    format_utc,
    parse_utc,
)


def in_backfill_window(expr: str) -> str:
    return between(expr, "2019-01-01", "2025-01-01")


def _in_incremental_window(expr: str) -> str:
    return between(expr, "2025-01-07", "2025-01-08")


_KNOWN_BRANCH_FILTER = "branch_code IN (SELECT internal_property_code FROM branches)"

# Defines `bookable` (each branch's active bookable services) and `eligible` (reservations to sync).
_ELIGIBLE_CTES = f"""
bookable AS (
    SELECT DISTINCT branch_code, service.id AS service_id
    FROM (SELECT internal_property_code AS branch_code, unnest(services) AS service FROM branches)
    WHERE service.is_active AND service.data.discriminator = 'Bookable' AND service.id IS NOT NULL
),
eligible AS (
    SELECT * FROM reservations SEMI JOIN bookable USING (branch_code, service_id)
    WHERE booking_state IN {BOOKING_STATES}
)"""

_RATES_CTE = f"""
rates AS (
    SELECT * FROM (SELECT *, {field("ServiceId")} AS service_id FROM records WHERE entity = 'Rates')
    SEMI JOIN bookable USING (branch_code, service_id)
)"""

# Defines `loadable`: every entity's records, with the two timestamps that extraction filters on.
LOADABLE_CTES = f"""
{RECORDS_CTE}, {_ELIGIBLE_CTES}, {_RATES_CTE},
loadable(entity, internal_property_code, id, first_time, second_time) AS (
    SELECT 'Customers', {PRIMARY_BRANCH}, id, created_utc, updated_utc FROM guests
    UNION ALL SELECT 'Reservations', branch_code, id, created_utc, updated_utc FROM eligible
    UNION ALL SELECT entity, branch_code, {field("Id")}, NULL, NULL FROM rates
    UNION ALL
    SELECT entity, {PRIMARY_BRANCH}, {field("Id")}, {field("CreatedUtc")}, {field("UpdatedUtc")}
    FROM records WHERE entity = 'Companies'
    UNION ALL
    SELECT entity, branch_code, {field("Id")}, {field("ConsumedUtc")}, {field("ClosedUtc")}
    FROM records WHERE entity = 'AccountingItems' AND {_KNOWN_BRANCH_FILTER}
    UNION ALL
    SELECT entity, branch_code, {field("Id")}, {field("CreatedUtc")}, {field("ClosedUtc")}
    FROM records WHERE entity = 'Bills' AND {_KNOWN_BRANCH_FILTER}
)"""

# Defines `spans`: the five-day extraction windows from 2019 through 2024.
DATE_WINDOWS_CTE = """
spans AS (
    SELECT day::DATE AS first_day,
        least(day::DATE + 5, make_date(year(day) + 1, 1, 1)) AS day_after
    FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(day)
    WHERE dayofyear(day) % 5 = 1
)"""

_COUNT_COLUMNS = "count(*) AS row_count, count(DISTINCT id) AS id_count"

SYNC_FULL = f"""
WITH {LOADABLE_CTES}
SELECT entity, internal_property_code, {_COUNT_COLUMNS} FROM loadable
WHERE entity = 'Rates' OR {in_backfill_window("first_time")} GROUP BY ALL
"""

SYNC_INCREMENTAL = f"""
WITH {LOADABLE_CTES}
SELECT entity, internal_property_code, {_COUNT_COLUMNS} FROM (
    FROM loadable WHERE entity = 'Rates' OR {_in_incremental_window("first_time")}
    UNION ALL FROM loadable WHERE {_in_incremental_window("second_time")}
)
GROUP BY ALL
"""

SYNC_CATCH_UP = f"""
WITH {_ELIGIBLE_CTES},
pulls AS (SELECT branch_code, id, unnest([created_utc, updated_utc]) AS moment FROM eligible)
SELECT run_day, branch_code AS internal_property_code, {_COUNT_COLUMNS} FROM (
    SELECT DATE '2025-01-01' AS run_day, branch_code, id FROM eligible
    WHERE {in_backfill_window("created_utc")}
    UNION ALL
    SELECT ({parse_utc("moment")})::DATE + 1, branch_code, id FROM pulls
    WHERE {between("moment", "2025-01-01", "2025-01-08")}
)
GROUP BY ALL
"""

RESERVATIONS_BACKFILL = f"""
WITH {_ELIGIBLE_CTES}, {DATE_WINDOWS_CTE}
SELECT id, branch_code AS internal_property_code, service_id, booking_state,
    {format_utc("start_utc")} AS start_utc, {format_utc("end_utc")} AS end_utc,
    {format_utc("created_utc")} AS created_utc, {format_utc("updated_utc")} AS updated_utc,
    first_day AS window_start, {NOW} AS insert_timestamp
FROM (SELECT *, {parse_utc("created_utc")} AS created FROM eligible)
JOIN spans ON created >= first_day AND created < day_after
"""

RESERVATIONS_INCREMENTAL = f"""
WITH {_ELIGIBLE_CTES}
SELECT pull, id, branch_code AS internal_property_code, booking_state,
    {format_utc("created_utc")} AS created_utc, {format_utc("updated_utc")} AS updated_utc,
    {NOW} AS insert_timestamp
FROM (
    SELECT 'updated' AS pull, * FROM eligible WHERE {_in_incremental_window("updated_utc")}
    UNION ALL SELECT 'created', * FROM eligible WHERE {_in_incremental_window("created_utc")}
)
"""

RESERVATIONS_WITHOUT_REPEATS = f"""
WITH {_ELIGIBLE_CTES}
SELECT id, branch_code AS internal_property_code, booking_state,
    {format_utc("updated_utc")} AS updated_utc, last_landed AS landed_at
FROM (
    SELECT * EXCLUDE (landed_at), max(landed_at) AS last_landed FROM eligible
    WHERE {_in_incremental_window("created_utc")} OR {_in_incremental_window("updated_utc")} GROUP BY ALL
)
"""

ACCOUNTING_ITEMS_BACKFILL = f"""
WITH {RECORDS_CTE}
SELECT {field("Id")} AS id, branch_code AS internal_property_code,
    {field("CustomerId")} AS customer_id, {field("Type")} AS item_type,
    {field("CostCenter")} AS cost_center, {field("Amount.Currency")} AS currency,
    try_cast({field("Amount.GrossValue")} AS DECIMAL(12, 2)) AS gross_value,
    {format_utc(field("ConsumedUtc"))} AS consumed_utc, {format_utc(field("ClosedUtc"))} AS closed_utc
FROM records
WHERE entity = 'AccountingItems' AND {_KNOWN_BRANCH_FILTER} AND {in_backfill_window(field("ConsumedUtc"))}
"""

BILLS_INCREMENTAL = f"""
WITH {RECORDS_CTE}
SELECT pull, {field("Id")} AS id, branch_code AS internal_property_code,
    {field("CustomerId")} AS customer_id, {field("Number")} AS bill_number,
    {field("State")} AS bill_state, {format_utc(field("CreatedUtc"))} AS created_utc,
    {format_utc(field("ClosedUtc"))} AS closed_utc, {format_utc(field("DueUtc"))} AS due_utc
FROM (
    SELECT 'created' AS pull, * FROM records WHERE {_in_incremental_window(field("CreatedUtc"))}
    UNION ALL SELECT 'closed', * FROM records WHERE {_in_incremental_window(field("ClosedUtc"))}
)
WHERE entity = 'Bills' AND {_KNOWN_BRANCH_FILTER}
"""

COMPANIES_BACKFILL = f"""
WITH {RECORDS_CTE}
SELECT {field("Id")} AS id, {PRIMARY_BRANCH} AS internal_property_code,
    {field("Name")} AS company_name, {field("Address.City")} AS city,
    {field("Address.CountryCode")} AS country_code,
    {format_utc(field("CreatedUtc"))} AS created_utc, {format_utc(field("UpdatedUtc"))} AS updated_utc
FROM records WHERE entity = 'Companies' AND {in_backfill_window(field("CreatedUtc"))}
"""

RATES_REBUILD = f"""
WITH {RECORDS_CTE}, {_ELIGIBLE_CTES}, {_RATES_CTE}
SELECT {field("Id")} AS id, branch_code AS internal_property_code, service_id,
    {field("Name")} AS rate_name, try_cast({field("IsActive")} AS BOOLEAN) AS is_active
FROM rates
"""

REPLACE_BRANCH = f"""
SELECT branch_code AS internal_property_code, if(branch_code = 'H007', 2, 1) AS load_no, {_COUNT_COLUMNS}
FROM reservations
WHERE branch_code <> 'H001' AND (branch_code <> 'H007' OR {in_backfill_window("created_utc")})
GROUP BY ALL
"""

APPEND_WITH_NEW_FIELDS = f"""
WITH {RECORDS_CTE}
SELECT if(landed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00', 1, 2) AS batch_no, {field("Id")} AS id,
    branch_code AS internal_property_code, {field("Number")} AS bill_number,
    {field("LegacyRef")} AS legacy_ref, {field("DueUtc")} AS due_utc
FROM records WHERE entity = 'Bills'
"""

APPEND_UNSEEN_RESERVATIONS = """
SELECT id, branch_code AS internal_property_code, booking_state, updated_utc, landed_at
FROM reservations batch
WHERE landed_at >= TIMESTAMPTZ '2025-01-07 00:00:00+00' AND NOT EXISTS (
    FROM reservations loaded
    WHERE loaded.id = batch.id AND loaded.branch_code = batch.branch_code
        AND loaded.landed_at >= TIMESTAMPTZ '2025-01-06 00:00:00+00'
        AND loaded.landed_at < TIMESTAMPTZ '2025-01-07 00:00:00+00'
)
"""

RESERVATIONS_UPSERT = f"""
SELECT branch_code AS internal_property_code, id, customer_id, booking_state,
    amount.gross_value AS gross_value, updated_utc, landed_at
FROM reservations
QUALIFY row_number() OVER (
    PARTITION BY branch_code, id ORDER BY {parse_utc("updated_utc")} DESC NULLS LAST, landed_at DESC
) = 1
"""

EXTRACTION_PLAN = f"""
WITH {_ELIGIBLE_CTES}, {DATE_WINDOWS_CTE},
pulls(entity, basis, in_full) AS (VALUES
    ('Customers', 'created', true), ('Customers', 'updated', false),
    ('Companies', 'created', true), ('Companies', 'updated', false),
    ('Reservations', 'created', true), ('Reservations', 'updated', false),
    ('AccountingItems', 'consumed', true), ('AccountingItems', 'closed', false),
    ('Bills', 'created', true), ('Bills', 'closed', false)
),
requests(sync_mode, entity, basis, first_day, day_after) AS (
    SELECT 'full', entity, basis, first_day, day_after FROM pulls, spans WHERE in_full
    UNION ALL SELECT 'incremental', entity, basis, DATE '2025-01-07', DATE '2025-01-08' FROM pulls
    UNION ALL SELECT unnest(['full', 'incremental']), 'Rates', NULL, NULL, NULL
)
SELECT sync_mode, internal_property_code, entity, basis,
    strftime(first_day, '%Y-%m-%dT00:00:00Z') AS start_utc,
    strftime(day_after, '%Y-%m-%dT00:00:00Z') AS end_utc,
    CASE WHEN entity IN ('Rates', 'Reservations') THEN coalesce((
        SELECT string_agg(service_id, ',' ORDER BY service_id) FROM bookable
        WHERE branch_code = internal_property_code
    ), '') END AS service_ids
FROM branches, requests
WHERE entity NOT IN ('Customers', 'Companies') OR internal_property_code = {PRIMARY_BRANCH}
"""

REQUEST_OUTCOMES = f"""
WITH {RECORDS_CTE}
SELECT request_id, branch_code, entity, count(*) OVER (PARTITION BY request_id) AS attempts,
    http_status,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed' WHEN document IS NULL THEN 'unreadable'
        WHEN objects IS NULL THEN 'missing_key' WHEN len(objects) = 0 THEN 'empty' ELSE 'ok'
    END AS outcome,
    if(outcome = 'ok', len(objects), 0) AS record_count
FROM answers
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY CASE WHEN http_status = 200 THEN attempt END NULLS LAST, attempt DESC, response_id
) = 1
"""

ENTITY_FIELD_INVENTORY = f"""
WITH {RECORDS_CTE},
fields AS (
    SELECT entity, landed_at, member.key AS field_name, CASE member.type
        WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
    FROM records, json_each(record) member
)
SELECT entity, field_name, count(*) AS present_count, count(*) - count(kind) AS null_count,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM fields GROUP BY ALL
"""

JSON_SNAPSHOT_EXPORT = f"""
SELECT branch_code AS internal_property_code, {NOW_SECONDS}::BIGINT AS ts, id,
    amount.gross_value AS gross_value, notes, updated_utc
FROM reservations
"""

SYNC_LOOKBACK_AUDIT = f"""
WITH changes AS (
    SELECT branch_code, ({parse_utc("updated_utc")})::DATE AS change_day,
        ({parse_utc("created_utc")})::DATE AS created_day,
        epoch_us(landed_at) >= epoch_us(change_day + 1) AS missed
    FROM reservations WHERE change_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_code, id, updated_utc ORDER BY landed_at) = 1
)
SELECT branch_code, change_day, count(*) AS change_count, count(*) FILTER (missed) AS missed_count,
    count(*) FILTER (NOT missed AND created_day = change_day) AS doubled_count
FROM changes GROUP BY branch_code, change_day
"""

SYNC_ORPHAN_CHECK = f"""
WITH {RECORDS_CTE},
pointers AS (
    SELECT *, customer_id IS NOT NULL AND customer_id NOT IN (
        SELECT id FROM guests WHERE {in_backfill_window("created_utc")}
    ) AS orphaned
    FROM (
        SELECT 'Reservations' AS entity, branch_code, customer_id FROM reservations
        UNION ALL SELECT entity, branch_code, {field("CustomerId")} FROM records
        WHERE entity IN ('Bills', 'AccountingItems')
    )
)
SELECT entity, branch_code, count(*) AS row_count,
    count(*) - count(customer_id) AS no_customer_count, count(*) FILTER (orphaned) AS orphan_count,
    count(DISTINCT customer_id) FILTER (orphaned) AS orphan_customers
FROM pointers GROUP BY ALL
"""
