"""Tests for fetching and loading entities. All tokens and records are synthetic."""

import json
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from innflow import schemas
from innflow.folders import CheckpointLog
from innflow.operators.branches import BRANCH_COLUMN, BranchRegistry
from innflow.operators.entities import (
    BILLS,
    ENTITIES,
    RATES,
    RESERVATIONS,
    SyncMode,
    SyncRun,
)
from innflow.operators.extraction import date_windows, build_extraction_requests
from innflow.operators.preparation import build_default_transforms
from innflow.operators.responses import count_document_records, parse_entity_records
from innflow.plans import sync
from innflow.plans.catch_up import CatchUpJob
from innflow.plans.fetch import FetchFailed, SourceClient
from innflow.plans.raw_feed import send_raw_records
from innflow.plans.sync import EntitySync, LandedEntities
from innflow.queries.shared_sql import RECORDS_CTE, field
from innflow.queries.sync import append_with_new_fields, load_with_inferred_schema
from innflow.sources.api import Credentials, SourceRequest
from innflow.sources.entity_tables import EntityTable
from innflow.sources.outbox import Delivery
from innflow.sources.retry import RetryPolicy
from innflow.sources.snapshots import scan_json_documents
from innflow.sources.tables import InputTables
from tests.services import FakeHotelSystem, KeyCheckingService, paged_hotel_system
from tests.support import (
    at,
    list_parquet_files,
    get_data_set_path,
    connect_duckdb,
    create_df,
    collect_rows,
    stopping_at,
)

NOW = at("2025-01-08")
NO_DELAY_RETRY = RetryPolicy(pause_seconds=0)


def branches(spark, bookable=("H1", "H2")):
    schema = InputTables(spark, get_data_set_path("sf0.001"))["branches"].schema
    service = {"id": "stay", "data": {"discriminator": "Bookable"}}
    rows = [
        {
            BRANCH_COLUMN: code,
            "access_token": f"secret-{code}",
            "subscription": subscription,
            "services": [service | {"is_active": code in bookable}],
        }
        for code, subscription in (("H1", None), ("H2", "S-9"))
    ]
    return BranchRegistry(create_df(spark, schema, rows))


def make_api_responses(spark, entity, records_by_branch):
    """Build a DataFrame with one API response per branch, from a record list or a raw body string."""
    rows = [
        (
            n,
            n,
            branch,
            entity,
            1,
            200,
            payload if isinstance(payload, str) else json.dumps({entity: payload}),
            NOW,
        )
        for n, (branch, payload) in enumerate(records_by_branch.items())
    ]
    return create_df(spark, schemas.API_RESPONSES, rows)


def make_reservations(spark, *timestamp_pairs):
    common_fields = {
        "branch_code": "H1",
        "service_id": "stay",
        "booking_state": "Started",
    }
    rows = [
        common_fields
        | {
            "id": created,
            "created_utc": created,
            "updated_utc": updated,
            "landed_at": NOW,
        }
        for created, updated in timestamp_pairs
    ]
    return create_df(spark, schemas.RESERVATIONS, rows)


def test_date_windows_are_contiguous_and_leap_year_ends_with_partial_window(spark):
    windows = collect_rows(spark.range(1), F.inline(date_windows(range(2023, 2025), 5)))
    assert len(windows) == 73 + 74
    assert all(earlier[1] == later[0] for earlier, later in pairwise(windows))
    assert windows[-1] == ("2024-12-31T00:00:00Z", "2025-01-01T00:00:00Z")


def test_request_filters():
    window = {"StartUtc": "a", "EndUtc": "b"}
    bills_request = SourceRequest("H1", "Bills", "closed", "a", "b", None, None)
    reservations_request = SourceRequest(
        "H1", "Reservations", "updated", "a", "b", ["s"], ["Started"]
    )
    rates_request = SourceRequest("H1", "Rates", None, None, None, [], None)
    assert bills_request.filters() == {"ClosedUtc": window}
    list_filters = {"ServiceIds": ["s"], "States": ["Started"]}
    assert reservations_request.filters() == {
        "TimeFilter": "Updated",
        **window,
        **list_filters,
    }
    assert rates_request.filters() == {"ServiceIds": []}


def test_syncs_all_entities_end_to_end(spark, warehouse):
    registry, run = branches(spark), SyncRun(NOW)
    requests = build_extraction_requests(registry, ENTITIES.values(), run)
    responses_df = SourceClient(
        FakeHotelSystem(failures=3), warehouse, NO_DELAY_RETRY
    ).fetch(requests, registry)
    attempt_counts = Counter(collect_rows(responses_df, "attempt", "http_status"))
    assert attempt_counts == {(1, None): 18, (2, 500): 18, (3, 500): 18, (4, 200): 18}
    assert "secret" not in str(collect_rows(responses_df)) + repr(
        Credentials("secret", "secret", "secret")
    )

    transforms = build_default_transforms(
        InputTables(spark, get_data_set_path("sf0.001"))["countries"]
    )
    failed_requests_df = EntitySync(warehouse, registry, transforms).run(
        LandedEntities(responses_df), run
    )
    tables = {name: EntityTable(warehouse, name).read() for name in ENTITIES}
    assert failed_requests_df.count() == 0
    assert [table.count() for table in tables.values()] == [2, 2, 2, 4, 4, 4]
    customers = collect_rows(
        tables["Customers"], BRANCH_COLUMN, "first_name_clean", "send_marketing_emails"
    )
    assert customers == [("H2", "ann", 1)] * 2
    reservations = collect_rows(
        tables["Reservations"], "amount.gross_value", "insert_timestamp"
    )
    assert set(reservations) == {(Decimal("1.50"), NOW)}


def test_fetch_raises_when_retries_are_exhausted(spark, warehouse):
    registry = branches(spark)
    requests = build_extraction_requests(registry, [RATES], SyncRun(NOW))
    with pytest.raises(FetchFailed, match="2 requests failed 4 times"):
        SourceClient(FakeHotelSystem(failures=4), warehouse, NO_DELAY_RETRY).fetch(
            requests, registry
        )
    assert [folder.name for folder in Path(warehouse.root).iterdir()] == ["fetched"]


def test_rates_are_removed_for_branch_without_active_services(spark, warehouse):
    rates = [{"Id": "r", "ServiceId": "stay"}]
    records_df = LandedEntities(
        make_api_responses(spark, "Rates", {"H1": rates, "H2": rates})
    ).records(RATES)
    for bookable in (("H1", "H2"), ("H2",)):
        table = EntitySync(warehouse, branches(spark, bookable)).load(
            records_df, RATES, SyncRun(NOW)
        )
        assert collect_rows(table.read(), BRANCH_COLUMN) == [
            (code,) for code in bookable
        ]


@pytest.mark.parametrize(("drop_repeats", "appended"), [(False, 4), (True, 1)])
def test_incremental_run_is_idempotent(spark, warehouse, drop_repeats, appended):
    recent_timestamps = ("2025-01-07T01:00:00Z", "2025-01-07T02:00:00Z")
    records_df = make_reservations(
        spark, ("2024-05-05T00:00:00Z", ""), recent_timestamps, recent_timestamps
    )
    job = EntitySync(warehouse, branches(spark), drop_repeats=drop_repeats)
    table = job.load(records_df, RESERVATIONS, SyncRun(NOW, SyncMode.FULL))
    backfill_files = set(list_parquet_files(table.path))
    for _ in range(2):
        job.load(records_df, RESERVATIONS, SyncRun(NOW))
    assert table.read().count() == 1 + appended and backfill_files < set(
        list_parquet_files(table.path)
    )


def test_unknown_entity_raises(spark, warehouse):
    with pytest.raises(ValueError, match="unknown entity 'customers'"):
        EntitySync(warehouse, branches(spark)).append_all(
            spark.range(1), "customers", NOW
        )


def test_catch_up_reprocesses_only_the_interrupted_run(spark, warehouse):
    days = ["2024-03-03", "2025-01-01", "2025-01-02", "2025-01-03"]
    records_df = make_reservations(spark, *((f"{day}T10:00:00Z",) * 2 for day in days))

    def make_job():
        return CatchUpJob(EntitySync(warehouse, branches(spark)), RESERVATIONS)

    make_job().run_through(records_df, date(2025, 1, 2))
    committed_files = set(list_parquet_files(make_job().table.path))
    with stopping_at(CheckpointLog, "append"):
        make_job().run_through(records_df, date(2025, 1, 4))
    assert make_job().next_day() == date(2025, 1, 3)

    make_job().run_through(records_df, date(2025, 1, 4))
    counts_by_day = Counter(
        day.day for (day,) in collect_rows(make_job().table.read(), "run_day")
    )
    assert counts_by_day == {1: 1, 2: 2, 3: 2, 4: 2} and committed_files < set(
        list_parquet_files(make_job().table.path)
    )


def test_raw_records_are_sent_with_their_branch_token(spark, warehouse, tmp_path):
    record_template = '{"Sum": 12.50,\n "Id": "%s", "Sum": 1.2345678901234567890e3, "DueUtc": "1T\\u0032"}'
    bodies_by_branch = {
        code: f'{{"Bills": [ {record_template % code} ]}}'
        for code in ("H1", "H2", "unknown")
    }
    service = KeyCheckingService(spark, tmp_path / "sent")
    sent_df = send_raw_records(
        make_api_responses(spark, "Bills", bodies_by_branch),
        branches(spark),
        warehouse,
        "all",
        Delivery(service),
    )
    assert collect_rows(service.received(spark), "payload") == [
        (record_template % "H1",),
        (record_template % "H2",),
    ]
    assert "secret" not in str(collect_rows(sent_df))


def test_schema_is_inferred_from_json_and_evolves(spark, warehouse):
    first_batch = [
        {
            "Id": "007",
            "id": 1,
            "Sum": {"Net": 1},
            "Mixed": 1,
            "Never": None,
            "a.b `c": [[1], []],
        },
        {
            "Id": "008",
            "Sum": {"Net": 2.5},
            "Mixed": {"x": 1},
            "Bare": {},
            "AtUtc": "1T2",
        },
    ]
    second_batch = [
        {"Id": 9, "id": 2, "Sum": {"Net": 3, "Tax": True}, "Never": 4, "New": "n"},
        {},
    ]
    for records in (first_batch, second_batch):
        tables = sync.append_with_inferred_schema(
            make_api_responses(spark, "Vouchers", {"H1": records}), warehouse, NOW
        )

    loaded_df = tables["vouchers"].read()
    assert dict(loaded_df.drop("_source").dtypes) == {
        **dict.fromkeys(["AtUtc", "Bare", "Id", "Mixed", "Never", "New"], "string"),
        "Sum": "struct<Net:decimal(38,18),Tax:boolean>",
        "a.b `c": "array<array<bigint>>",
        "id__2": "bigint",
    }
    assert collect_rows(
        loaded_df, "Id", "id__2", "Sum.Net", "Mixed", "Never", "AtUtc"
    ) == [
        ("007", 1, 1.0, "1", None, None),
        ("008", None, 2.5, '{"x":1}', None, "1 2"),
        ("9", 2, 3.0, None, "4", None),
        (None,) * 6,
    ]


def test_field_type_change_adds_suffixed_column(spark, warehouse):
    batches = [
        {"Sum": 1, "Tags": [1]},
        {"Sum": 1.5, "Tags": [{"a": 1}]},
        {"Sum": 2.5, "sum": "x"},
    ]
    for record in batches:
        tables = sync.append_with_inferred_schema(
            make_api_responses(spark, "Vouchers", {"H1": [record]}), warehouse, NOW
        )
    assert collect_rows(
        tables["vouchers"].read(), "Sum", "Sum__2", "sum__3", "Tags", "Tags__2"
    ) == [
        (1, None, None, [1], None),
        (None, 1.5, None, None, [{"a": 1}]),
        (None, 2.5, "x", None, None),
    ]


def test_schema_inference_preserves_all_sample_values(spark):
    def normalize_record(record):
        timestamps = {
            name: value and value.replace("T", " ")
            for name, value in record.items()
            if "Utc" in name
        }
        values = record | {
            name: timestamp or None for name, timestamp in timestamps.items()
        }
        non_null_values = {
            name: value for name, value in values.items() if value is not None
        }
        return {
            name: normalize_record(value) if isinstance(value, dict) else value
            for name, value in non_null_values.items()
        }

    data_dir = get_data_set_path("sf0.01")
    sql = f"WITH {RECORDS_CTE} SELECT response_id, position, record FROM records ORDER BY ALL"
    expected = [
        json.loads(row[2], parse_float=Decimal)
        for row in connect_duckdb(data_dir).sql(sql).fetchall()
    ]
    loaded_df = load_with_inferred_schema(spark, data_dir)
    rows = (
        loaded_df.orderBy("_source.response_id", "_source.position")
        .toArrow()
        .to_pylist()
    )
    records = [row[row["_source"]["entity"].lower()] for row in rows]
    assert list(map(normalize_record, records)) == list(map(normalize_record, expected))


def test_schema_inference_preserves_all_edge_case_records(spark, awkward_dir):
    sql = f"WITH {RECORDS_CTE} SELECT response_id, position, {field('Id')}, {field('id')} FROM records"
    loaded_df = load_with_inferred_schema(spark, awkward_dir)
    expected = sorted(connect_duckdb(awkward_dir).sql(sql).fetchall())
    id_columns = [
        F.coalesce(*(f"{entity}.{name}" for entity in loaded_df.columns[1:]))
        for name in ("Id", "id__2")
    ]
    assert (
        collect_rows(loaded_df, "_source.response_id", "_source.position", *id_columns)
        == expected
    )


def test_malformed_document_yields_no_records(spark, tmp_path):
    # Synthetic test files, deliberately corrupted.
    contents = [
        b'{\n"Bills": [{"Id": "a"}, {"Id": "a"}, {}, 3]}',
        b"",
        b'{"Bills": [{}',
        b"\xff{}",
    ]
    (tmp_path / "H 1").mkdir()
    for response_id, content in enumerate(contents):
        (tmp_path / "H 1" / f"Bills_{response_id}.json").write_bytes(content)
    documents_df = scan_json_documents(spark, str(tmp_path))
    counts_df = count_document_records(
        documents_df, ["response_id", "branch_code", "entity"]
    )
    malformed_rows = [
        (response_id, "H 1", "Bills", False, 0, 0) for response_id in (1, 2, 3)
    ]
    assert collect_rows(counts_df) == [(0, "H 1", "Bills", True, 3, 1), *malformed_rows]


def test_parses_all_records_with_large_body_or_duplicate_keys(spark):
    record_json = F.concat(
        F.lit('{"Id": "a", "Note": "'), F.repeat(F.lit("x"), 100_000), F.lit('"},')
    )
    records_json = F.repeat(record_json, (F.col("attempt") * 1500).cast("int"))
    large_body_df = make_api_responses(spark, "Bills", {"H1": []}).repartition(1)
    large_body_df = large_body_df.withColumn(
        "body", F.concat(F.lit('{"Bills": ['), records_json, F.lit("{}]}"))
    )
    assert collect_rows(
        parse_entity_records(large_body_df, BILLS).groupBy("Id").count()
    ) == [("a", 1500), (None, 1)]

    body = (
        '{"Bills": 1, "Bills": [{"Id": "a"}, {"Id": "b", "State": "x", "State": "y"}]}'
    )
    duplicate_keys_df = parse_entity_records(
        make_api_responses(spark, "Bills", {"H1": body}), BILLS
    )
    assert collect_rows(duplicate_keys_df, "Id", "State") == [("a", None), ("b", "y")]


def test_parser_recursion_limit_raises_instead_of_dropping_records(spark):
    nested_body = (
        '{"Bills": [{"Id": "a", "Deep": ' + "[" * 200_000 + "]" * 200_000 + "}]}"
    )
    with pytest.raises(PySparkException, match="RecursionError"):
        parse_entity_records(
            make_api_responses(spark, "Bills", {"H1": nested_body}), BILLS
        ).collect()


def make_bill(bill_id, created_utc="2025-01-07T01:00:00Z"):
    return {"Id": bill_id, "CreatedUtc": created_utc}


def test_rerun_loads_recovered_response_without_duplicates(spark, warehouse):
    def run_sync(h2_payload):
        responses_df = make_api_responses(
            spark, "Bills", {"H1": [make_bill("a")], "H2": h2_payload}
        )
        job = EntitySync(warehouse, branches(spark))
        return job.run(LandedEntities(responses_df), SyncRun(NOW), ["Bills"])

    assert collect_rows(run_sync("<html>down</html>"), "branch_code") == [("H2",)]
    with stopping_at(sync, "commit"):
        run_sync([make_bill("b")])
    assert collect_rows(EntityTable(warehouse, "Bills").read(), "Id") == [("a",)]
    assert run_sync([make_bill("b")]).count() == 0
    assert collect_rows(EntityTable(warehouse, "Bills").read(), "Id") == [
        ("a",),
        ("b",),
    ]


def test_one_unreadable_input_leaves_all_tables_unchanged(spark, warehouse):
    job = EntitySync(warehouse, branches(spark))
    run = SyncRun(NOW, SyncMode.FULL)
    created_utc = "2024-05-05T00:00:00Z"
    valid_df = make_reservations(spark, (created_utc, ""))

    def run_sync(bill_id, reservations_df):
        responses_df = make_api_responses(
            spark, "Bills", {"H1": [make_bill(bill_id, created_utc)]}
        )
        job.run(
            LandedEntities(responses_df, {"Reservations": reservations_df}),
            run,
            ["Bills", "Reservations"],
        )

    run_sync("old", valid_df)
    with pytest.raises(PySparkException):
        run_sync(
            "new",
            valid_df.repartition(2).filter(
                F.assert_true(F.spark_partition_id() < 0).isNull()
            ),
        )
    assert collect_rows(EntityTable(warehouse, "Bills").read(), "Id") == [("old",)]
    assert EntityTable(warehouse, "Reservations").read().count() == 1


def test_only_records_in_the_window_are_staged(spark):
    old_bill = make_bill("old", "2020-01-01T00:00:00Z")
    responses_df = make_api_responses(
        spark, "Bills", {"H1": [old_bill, make_bill("new")], "H2": [old_bill]}
    )
    staged_df = sync.stage_responses(responses_df, [BILLS], SyncRun(NOW))
    assert collect_rows(staged_df, "record", "record_count") == [
        (json.dumps(make_bill("new")), 2),
        (None, 1),
    ]


def test_full_sync_fetches_services_and_preserves_all_fields(spark, warehouse):
    branches_df = branches(spark, bookable=()).branches.drop("services", "service_ids")
    run = SyncRun(NOW, SyncMode.FULL, years=range(2023, 2024))
    SourceClient(FakeHotelSystem(), warehouse, NO_DELAY_RETRY).sync(
        branches_df, run, {}, ["Rates", "Bills"]
    )
    rates_df, bills_df = (
        EntityTable(warehouse, name).read() for name in ("Rates", "Bills")
    )
    assert collect_rows(rates_df, "ServiceId", "FirstName") == [("stay", " ANN ")] * 2
    assert collect_rows(bills_df, "Amount.GrossValue") == [(Decimal("1.5"),)] * 2 * 73


def test_undeclared_fields_are_preserved_at_any_depth_without_overwriting_columns(
    spark, warehouse
):
    item = {
        "Id": "a",
        "ID": "b",
        "pull": 7,
        "PaidUtc": "1T2",
        "Amount": {"Tax": {"Rate": 19}},
    }
    item["ConsumedUtc"] = "2025-01-07T01:00:00Z"
    responses_df = make_api_responses(spark, "AccountingItems", {"H1": [item]})
    job = EntitySync(warehouse, branches(spark))
    job.run(LandedEntities(responses_df), SyncRun(NOW), ["AccountingItems"])
    loaded_df = EntityTable(warehouse, "AccountingItems").read()
    columns = "Id", "ID__2", "pull", "pull__2", "PaidUtc", "Amount.Tax.Rate"
    assert collect_rows(loaded_df, *columns) == [("a", "b", "consumed", 7, "1 2", 19)]


def test_fetch_paginates_large_windows(spark, warehouse):
    registry = branches(spark)
    requests = build_extraction_requests(registry, [RATES], SyncRun(NOW))
    pages_df = SourceClient(paged_hotel_system, warehouse).fetch(requests, registry)
    assert len(set(collect_rows(pages_df, "request_id"))) == 6
    assert collect_rows(
        count_document_records(pages_df, ["planned_id"]), "id_count"
    ) == [(3,), (3,)]


def test_row_group_size_stays_bounded_when_large_pages_follow_empty_pages(
    spark, warehouse
):
    def transport(request, _):
        page = int(request.cursor or 0)
        rates = [
            {"Id": str(page), "Name": random.Random(page).randbytes(100_000).hex()}
        ]
        body = json.dumps({"Rates": rates} if page >= 200 else {})
        return 200, body, str(page + 1) if page < 259 else None

    registry = branches(spark)
    requests = build_extraction_requests(registry, [RATES], SyncRun(NOW))
    pages_df = SourceClient(transport, warehouse, connections=1).fetch(
        requests, registry
    )
    [metadata] = map(pq.read_metadata, list_parquet_files(warehouse.path("fetched")))
    assert (
        max(
            metadata.row_group(n).total_byte_size
            for n in range(metadata.num_row_groups)
        )
        < 5 << 20
    )
    assert collect_rows(
        count_document_records(pages_df, ["planned_id"]), "id_count"
    ) == [(60,), (60,)]


def test_fields_resolve_to_their_mapped_columns(spark, tmp_path):
    old_df = make_api_responses(
        spark, "Bills", {"H1": [{"ID": "x", "Id": "a", "Number": 3, "Id__2": "y"}]}
    )
    new_df = make_api_responses(
        spark, "Bills", {"H1": [{"Id": "b", "Number": "003", "batch_no": 0}]}
    )
    responses_df = old_df.withColumn("landed_at", F.lit(at("2020-01-01"))).union(new_df)
    responses_df.write.parquet(f"{tmp_path}/api_responses.parquet")
    loaded_df = append_with_new_fields(spark, tmp_path)
    assert collect_rows(loaded_df, "batch_no", "id", "bill_number") == [
        (1, "a", "3"),
        (2, "b", "003"),
    ]


def test_entities_with_conflicting_fields_load_into_separate_structs(spark, tmp_path):
    rooms_df = make_api_responses(
        spark, "Rooms", {"H1": [{"Id": "r", "Position": 2, "_source": 0.1}]}
    )
    responses_df = rooms_df.union(
        make_api_responses(spark, "Keys", {"H1": [{"Id": 5}]})
    )
    responses_df.write.parquet(f"{tmp_path}/api_responses.parquet")
    columns = (
        "_source.position",
        "keys.Id",
        "rooms.Id",
        "rooms.Position",
        "rooms._source__2",
    )
    assert collect_rows(load_with_inferred_schema(spark, tmp_path), *columns) == [
        (1, 5, None, None, None),
        (1, None, "r", 2, Decimal("0.1")),
    ]
