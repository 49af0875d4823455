"""DuckDB reference SQL for the file ingest queries."""

_FOLDER_PATTERN = "Landing/dx_([A-Z]+)_([a-z]+)_Landing/"

LINE_COUNT_EXPR = """(
    len(string_split(file_text, chr(10))) - (file_text = '' OR ends_with(file_text, chr(10)))::INT
)"""

# Defines the `routed` (all landed files) and `files` (those with a target table) CTEs.
FILES_CTE = f"""
paths AS (
    SELECT *, regexp_extract(object_key, '{_FOLDER_PATTERN}(.+)', ['system', 'environment', 'file']) AS path
    FROM landed_files
),
names AS (
    SELECT *, regexp_extract(path.file, '^(SEU_)?([A-Z_]+)_', 2) AS raw_name,
        ends_with(raw_name, '_IL') AS initial_load,
        CASE WHEN raw_name <> '' THEN lower(if(initial_load, left(raw_name, -3), raw_name))
            WHEN path.system = 'PRICE' THEN 'price_list'
            WHEN path.system = 'CLAIMS' THEN 'voucher_claims'
            WHEN path.system = 'KIOSK' THEN 'kiosk'
            WHEN path.system = 'POLL' THEN regexp_replace(path.file, '_?[^_]*$', '')
        END AS name
    FROM paths
),
routed AS (
    SELECT *, nullif(path.system, '') AS source_system,
        CASE WHEN path.system = '' THEN 'unknown_directory'
            WHEN path.environment <> 'prod' THEN 'non_production'
            WHEN name IS NULL THEN if(path.system = 'BI', 'excluded_source', 'unknown_source')
            WHEN name = '' THEN 'empty_name'
        END AS skip_reason,
        CASE WHEN skip_reason IS NULL THEN 'db_raw.' || CASE
            WHEN name = 'price_list' THEN 'price_list_in'
            WHEN name IN ('optins', 'optins_eu') THEN 'survey_optins' ELSE name END
        END AS table_name
    FROM names
),
files AS (
    SELECT *, {LINE_COUNT_EXPR} AS linecount, (table_name <> 'db_raw.price_list_in')::INT AS headers,
        greatest(linecount - headers, 0) AS data_lines
    FROM routed WHERE table_name IS NOT NULL
)"""

_SUMMARY_CTE = """
summary AS (
    SELECT table_name, count(*) AS file_count, sum(linecount)::BIGINT AS linecount,
        count(*) FILTER (initial_load) AS initial_load_files,
        sum(size_bytes) / 1048576 AS size_in_mb, max(last_modified) AS last_modified,
        string_agg(DISTINCT source_system, ',' ORDER BY source_system) AS source_systems
    FROM files GROUP BY table_name
)"""

# Defines the `reconciled` CTE: one row per ingest source with its `needs_reload` flag.
RECONCILED_CTE = f"""
{FILES_CTE}, {_SUMMARY_CTE},
reconciled AS (
    SELECT source.*, source_systems, file_count, summary.linecount, row_count,
        last_file.linecount AS last_file_linecount, last_file.initial_load,
        (source.table_name <> 'db_raw.price_list_in')::INT AS header,
        if(load_mode = 'append', summary.linecount - header * file_count,
            last_file.linecount - header) AS expected,
        row_count / nullif(expected, 0) AS fraction,
        coalesce(
            fraction < 0.98 OR fraction > 1 OR (expected = 0 AND row_count > 0)
            OR load_mode IS DISTINCT FROM mode_tobe OR incremental IS DISTINCT FROM incremental_tobe
            OR (mode_tobe = 'replace_on_new_data'
                AND (incremental_tobe AND files_to_process = 1) IS NOT TRUE),
            false
        ) AS needs_reload
    FROM ingest_sources source
    LEFT JOIN summary ON summary.table_name = source.table_name
    LEFT JOIN table_stats ON table_stats.table_name = source.table_name
    LEFT JOIN files last_file ON object_key = last_path
)"""

_FILE_NAME_PATTERN = "(?:SEU_)?([A-Z_]+)_(?:([0-9]{1,2})_)?(?:([0-9]{4})_)?(?:([0-9]{8})_)?([0-9]{3})?([.].{3,6})?"

CLASSIFY_FILES = f"""
SELECT object_key, part.system AS source_system, part.environment AS environment,
    'db_raw.' || lower(regexp_replace(part.name, '_IL$', '')) AS table_name,
    ends_with(part.name, '_IL') AS initial_load, nullif(part.month, '') AS file_month,
    nullif(part.year, '') AS file_year, nullif(part.day, '') AS extraction_day,
    nullif(part.batch, '') AS batch, nullif(part.ending, '') AS file_extension,
    size_bytes / 1048576 AS size_in_mb
FROM (
    SELECT *, regexp_extract(object_key, '{_FOLDER_PATTERN}{_FILE_NAME_PATTERN}', [
        'system', 'environment', 'name', 'month', 'year', 'day', 'batch', 'ending'
    ]) AS part
    FROM landed_files
)
WHERE part.system <> ''
"""

ROUTE_FILES = f"WITH {FILES_CTE} SELECT object_key, source_system, table_name, skip_reason FROM routed"

TABLE_FILE_SUMMARY = f"WITH {FILES_CTE}, {_SUMMARY_CTE} SELECT * FROM summary"

RECONCILE_LOADS = f"""
WITH {RECONCILED_CTE}
SELECT source_name, table_name, source_systems, file_count, linecount, row_count,
    last_file_linecount, initial_load, fraction, needs_reload
FROM reconciled
"""

RELOAD_REASONS = f"""
WITH {RECONCILED_CTE}
SELECT source_name, reason, row_count, expected AS expected_rows FROM reconciled, (VALUES
    ('loaded_short', fraction < 0.98),
    ('loaded_over', fraction > 1),
    ('rows_without_lines', expected = 0 AND row_count > 0),
    ('mode_differs', load_mode IS DISTINCT FROM mode_tobe),
    ('incremental_differs', incremental IS DISTINCT FROM incremental_tobe),
    ('not_file_by_file', mode_tobe = 'replace_on_new_data'
        AND (incremental_tobe AND files_to_process = 1) IS NOT TRUE)
) t(reason, holds)
WHERE holds
"""

RELOAD_ACTIONS = f"""
WITH {RECONCILED_CTE},
flagged AS (
    SELECT *, if(
        (incremental_tobe AND mode_tobe = 'replace_on_new_data') OR contains(table_name, 'bound'),
        1, files_to_process
    ) AS file_limit
    FROM reconciled WHERE needs_reload
)
SELECT source_name, table_name, mode_tobe AS load_mode, incremental_tobe AS incremental,
    file_limit AS files_to_process, '' AS last_path,
    if(file_limit = 1, coalesce(file_count, 0) + 1, 2) AS runs,
    row_number() OVER (ORDER BY table_name, source_name) AS position,
    source_name = min(source_name) OVER (PARTITION BY table_name) AS clears_table
FROM flagged
"""

RELOAD_RUN_SCHEDULE = f"""
WITH {FILES_CTE},
queued AS (
    SELECT source_name, mode_tobe, object_key, data_lines, if(
        files_to_process >= 1,
        (row_number() OVER (PARTITION BY source_name ORDER BY object_key) - 1)
            // greatest(files_to_process, 1) + 1,
        1
    ) AS run_no
    FROM ingest_sources JOIN files USING (table_name)
),
busy AS (
    SELECT source_name, run_no, count(*) AS files_taken, max(object_key) AS last_path, if(
        mode_tobe = 'append',
        sum(sum(data_lines)) OVER (PARTITION BY source_name ORDER BY run_no),
        arg_max(data_lines, object_key)
    )::BIGINT AS rows_after
    FROM queued GROUP BY source_name, mode_tobe, run_no
)
SELECT * FROM busy
UNION ALL
SELECT source_name, count(run_no) + 1, 0, coalesce(max(busy.last_path), ''),
    coalesce(arg_max(rows_after, run_no), 0)
FROM ingest_sources LEFT JOIN busy USING (source_name) GROUP BY source_name
"""

INGEST_NEW_FILES = f"""
WITH {FILES_CTE},
pending AS (
    SELECT source_name, object_key, data_lines, coalesce(files_to_process, 0) < 1
        OR row_number() OVER (PARTITION BY source_name ORDER BY object_key) <= files_to_process
        AS taken
    FROM ingest_sources JOIN files USING (table_name) WHERE object_key > coalesce(last_path, '')
)
SELECT source_name, table_name, count(*) FILTER (taken) AS files_taken,
    count(*) FILTER (NOT taken) AS files_left,
    coalesce(sum(data_lines) FILTER (taken), 0)::BIGINT AS rows_read,
    coalesce(max(object_key) FILTER (taken), last_path) AS new_last_path
FROM ingest_sources LEFT JOIN pending USING (source_name)
WHERE incremental GROUP BY source_name, table_name, last_path
"""

_VALID_LINE_PATTERN = (
    r'[^,]+,\d{4}-\d\d-\d\d,-?\d{1,9},-?\d{1,9}\.\d\d,([^,"]*|"([^"]|"")*")'
)

_LINES_CTE = rf"""
{FILES_CTE},
split_files AS (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS parts FROM files),
lines AS (
    SELECT object_key, table_name, line_order, line, string_split(line, ',') AS fields,
        regexp_full_match(line, '{_VALID_LINE_PATTERN}')
            AND fields[2] >= '0001' AND try_cast(fields[2] AS DATE) IS NOT NULL AS is_good
    FROM (SELECT *, unnest(parts) line, generate_subscripts(parts, 1) line_order FROM split_files)
    WHERE line_order > headers AND line_order <= linecount
)"""

PARSE_LANDED_ROWS = f"""
WITH {_LINES_CTE}
SELECT object_key, table_name, count(fields) AS good_rows, data_lines - count(fields) AS bad_rows,
    coalesce(sum(fields[3]::BIGINT), 0)::BIGINT AS quantity_sum,
    coalesce(sum(fields[4]::DECIMAL(11, 2)), 0)::DECIMAL(28, 2) AS amount_sum
FROM files LEFT JOIN (FROM lines WHERE is_good) USING (object_key, table_name)
GROUP BY object_key, table_name, data_lines
"""

_NOTE_EXPR = "array_to_string(fields[5:], ',')"

LANDED_TYPED_ROWS = f"""
WITH {_LINES_CTE}
SELECT table_name, object_key, line_order, fields[1] AS ref, fields[2]::DATE AS booked_on,
    fields[3]::INT AS quantity, fields[4]::DECIMAL(11, 2) AS amount,
    if(starts_with({_NOTE_EXPR}, '"'), replace({_NOTE_EXPR}[2:-2], '""', '"'), {_NOTE_EXPR}) AS note
FROM lines WHERE is_good
"""

LANDED_BAD_LINES = f"""
WITH {_LINES_CTE} SELECT table_name, object_key, line_order, line FROM lines WHERE NOT is_good
"""

INGEST_COVERAGE_GAPS = f"""
WITH {FILES_CTE}, {_SUMMARY_CTE}
SELECT table_name, coalesce(summary.file_count, 0) AS file_count,
    coalesce(sources, 0) AS source_count, listed IS NOT NULL AS has_stats, row_count, concat_ws(
        ',', CASE WHEN summary.file_count IS NULL THEN 'no_files' END,
        CASE WHEN sources IS NULL THEN 'no_source' END, CASE WHEN listed IS NULL THEN 'no_stats' END
    ) AS gaps
FROM summary
FULL JOIN (SELECT table_name, count(*) sources FROM ingest_sources GROUP BY ALL) USING (table_name)
FULL JOIN (SELECT *, true AS listed FROM table_stats) USING (table_name)
WHERE gaps <> ''
"""

INGEST_UNTIL_IDLE = f"""
WITH {FILES_CTE},
sources AS (
    SELECT row_number() OVER () AS source_no, coalesce(load_mode = 'append', false) AS appends, *
    FROM (FROM ingest_sources UNION ALL BY NAME FROM added_sources) WHERE incremental
),
taken AS (
    SELECT *, row_number() OVER (PARTITION BY source_no ORDER BY object_key) AS place,
        if(files_to_process >= 1, (place - 1) // files_to_process + 1, 1) AS run
    FROM sources JOIN files USING (table_name) WHERE object_key > coalesce(last_path, '')
),
replacements AS (
    SELECT DISTINCT ON (table_name) * FROM taken WHERE NOT appends
    ORDER BY run DESC, object_key DESC
),
lasting AS (
    FROM replacements
    UNION ALL
    SELECT taken.* FROM taken LEFT JOIN replacements USING (table_name)
    WHERE taken.appends AND taken.run >= coalesce(replacements.run, 0)
),
work AS (SELECT table_name, max(run) AS runs, count(*) AS files FROM taken GROUP BY ALL),
held AS (
    SELECT table_name, count(*) AS lines, count(DISTINCT object_key) AS files,
        sum(length(line)) AS length
    FROM (
        SELECT *, unnest(regexp_split_to_array(file_text, '\\r?\\n')[headers + 1:linecount]) AS line
        FROM lasting
    )
    GROUP BY ALL
)
SELECT DISTINCT table_name, coalesce(runs, 0) AS rounds, coalesce(work.files, 0) AS files_taken,
    coalesce(lines, 0) AS row_count, coalesce(held.files, 0) AS file_count,
    coalesce(length, 0)::BIGINT AS text_length
FROM sources LEFT JOIN work USING (table_name) LEFT JOIN held USING (table_name)
"""
