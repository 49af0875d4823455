"""Planning of sync requests and extraction of the records they cover."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.functions.columns import named, record, explode_structs
from innflow.functions.times import TimeRange, format_utc_timestamp
from innflow.operators.branches import BRANCH_COLUMN, BranchRegistry
from innflow.operators.entities import Entity, SyncRun
from innflow.operators.versions import latest_per_key


def date_windows(years: range, days: int) -> Column:
    """Return an array of tumbling (start_utc, end_utc) windows, restarting on each 1 January."""

    def format_midnight_utc(day: Column) -> Column:
        return F.concat(day.cast("string"), F.lit("T00:00:00Z"))

    def build_year_windows(year: Column) -> Column:
        year_start, next_year_start = (
            F.make_date(y, F.lit(1), F.lit(1)) for y in (year, year + 1)
        )
        offsets = F.sequence(
            F.lit(0), F.datediff(next_year_start, year_start) - 1, F.lit(days)
        )
        return F.transform(
            offsets,
            lambda offset: record(
                start_utc=format_midnight_utc(F.date_add(year_start, offset)),
                end_utc=format_midnight_utc(
                    F.least(F.date_add(year_start, offset + days), next_year_start)
                ),
            ),
        )

    return F.flatten(F.transform(F.lit(list(years)), build_year_windows))


def window_start(day: Column, days: int) -> Column:
    """Return the start date of the ``date_windows`` window that contains ``day``."""
    return F.date_sub(day, (F.dayofyear(day) - 1) % days)


def build_extraction_requests(
    registry: BranchRegistry, entities: Iterable[Entity], run: SyncRun
) -> DataFrame:
    """Return one row per sync request, with the filters that the source applies to it."""
    request_specs = (
        record(
            entity=entity.name,
            basis=F.lit(basis).cast("string"),
            shared=entity.shared,
            needs_service=entity.needs_service,
            states=F.lit(list(entity.states) or None).cast("array<string>"),
        )
        for entity in entities
        for basis in run.bases(entity) or [None]
    )
    if run.is_full:
        windows = date_windows(run.years, run.window_days)
    else:
        time_range = run.time_range
        windows = F.array(
            record(
                start_utc=format_utc_timestamp(time_range.start),
                end_utc=format_utc_timestamp(time_range.end),
            )
        )
    return (
        registry.branches.select(
            BRANCH_COLUMN, "service_ids", explode_structs(request_specs)
        )
        .filter(~F.col("shared") | (F.col(BRANCH_COLUMN) == registry.primary_branch))
        .select(
            BRANCH_COLUMN,
            "entity",
            "basis",
            F.inline_outer(F.when(F.col("basis").isNotNull(), windows)),
            F.when(F.col("needs_service"), F.col("service_ids")).alias("service_ids"),
            "states",
        )
        .withColumn(
            "request_id",
            F.xxhash64(BRANCH_COLUMN, "entity", "basis", "start_utc", "end_utc"),
        )
    )


def assign_branch(
    records: DataFrame, entity: Entity, registry: BranchRegistry
) -> DataFrame:
    """Add each record's target branch: its own, or the primary branch for a shared entity."""
    branch_code = (
        F.lit(registry.primary_branch).cast("string")
        if entity.shared
        else F.col("branch_code")
    )
    return records.withColumn(BRANCH_COLUMN, branch_code).filter(
        F.col(BRANCH_COLUMN).isNotNull()
    )


def filter_eligible_records(
    records: DataFrame, entity: Entity, registry: BranchRegistry
) -> DataFrame:
    """Keep records of known branches with an allowed state and bookable service, if required."""
    df = assign_branch(records, entity, registry)
    columns = [named(name) for name in df.columns]
    if entity.states:
        df = df.filter(F.col(entity.column("State")).isin(*entity.states))
    if entity.needs_service:
        join_keys = [BRANCH_COLUMN, entity.column("ServiceId")]
        df = df.join(registry.services().toDF(*join_keys), join_keys, "left_semi")
    elif not entity.shared:
        df = df.join(registry.lookup(), BRANCH_COLUMN, "left_semi")
    return df.select(*columns)


def filter_by_time_window(
    records: DataFrame, entity: Entity, bases: Sequence[str], time_range: TimeRange
) -> DataFrame:
    """Return one row per record and basis with a timestamp in ``time_range``.

    The matching basis is stored in ``pull``, and all bases are evaluated in a single scan. If
    ``bases`` is empty, the records are returned unchanged.
    """
    if not bases:
        return records
    timestamps = {basis: F.col(entity.time_column(basis)) for basis in bases}
    matched_bases = F.array(
        *(
            F.when(time_range.holds_utc_text(ts), basis)
            for basis, ts in timestamps.items()
        )
    )
    return (
        records.filter(
            reduce(or_, map(time_range.bounds_utc_text, timestamps.values()))
        )
        .withColumn("pull", F.explode(matched_bases))
        .filter(F.col("pull").isNotNull())
    )


def may_match_run(
    json_text: Column, entity_name: Column, entities: Sequence[Entity], run: SyncRun
) -> Column:
    """Build a pre-filter on raw JSON that rejects records no request of ``run`` can match."""

    def in_range(parsed: Column, entity: Entity) -> Column:
        paths = [f"$.{basis.capitalize()}Utc" for basis in run.bases(entity)]
        timestamps = [F.try_variant_get(parsed, path, "string") for path in paths]
        return reduce(
            or_, map(run.time_range.bounds_utc_text, timestamps), F.lit(not timestamps)
        )

    def matches_any_entity(parsed: Column) -> Column:
        conditions = (
            (entity_name == entity.name) & in_range(parsed, entity)
            for entity in entities
        )
        return reduce(or_, conditions, F.lit(False))

    return F.exists(F.array(F.parse_json(json_text)), matches_any_entity)


def extract_records(
    records: DataFrame, entity: Entity, registry: BranchRegistry, run: SyncRun
) -> DataFrame:
    """Return the landed records covered by the requests of ``run``.

    A full run adds ``window_start``, derived from the record's timestamp to avoid a range join.
    """
    bases = run.bases(entity)
    df = filter_eligible_records(records, entity, registry)
    df = filter_by_time_window(df, entity, bases, run.time_range)
    if run.is_full and bases:
        day = F.left(entity.time_column(bases[0]), F.lit(10)).try_cast("date")
        df = df.withColumn("window_start", window_start(day, run.window_days))
    return df


def deduplicate_records(extracted: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate records returned by overlapping requests, keeping the latest landed copy."""
    key_columns = [BRANCH_COLUMN, *entity.schema.names]
    tiebreakers = [
        name for name in ("response_id", "pull") if name in extracted.columns
    ]
    return latest_per_key(extracted, key_columns, ["landed_at", *tiebreakers])
