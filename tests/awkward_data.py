"""A small data set of edge-case values, combined at random with a fixed seed.

All names, addresses, tokens and corrupted texts are synthetic test data.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, get_data_set_path

NOW = at("2025-01-08")

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
EMOJI = "\N{SLIGHTLY SMILING FACE}"

BLANKS = [None, "", " "]

NAMES = [
    *BLANKS,
    *[
        "Ann",
        " ann ",
        f"{NBSP}ANN\t",
        f"Bo{WIDE_SPACE}",
        "A",
        "TBC",
        "Whitbcombe",
        "Zoë",
        "ÉMILE",
    ],
    *[
        "Ann Lee",
        EMOJI,
        EMOJI * 2,
        'say "hi"\\',
        "line\nbreak",
        "x" * 19,
        "x" * 20,
        "none",
    ],
]

USABLE_EMAILS = [
    "ann@example.com",
    "Ann@Example.COM",
    "bo+x@example.com",
    "cy@host.example",
]

EMAILS = [
    *BLANKS,
    *USABLE_EMAILS * 6,
    *[
        " ann@example.com",
        "ann@example.com\n",
        f"{NBSP}ann@example.com",
        "a@example.com",
    ],
    *[
        "ann@example.com;",
        "ann@example.com.;",
        "#*;.ann@example.com",
        "an..n@example.com",
    ],
    *[
        "x1@guest.example.com",
        "x1@GUEST.example.com",
        "tbc@example.com",
        "nobody",
        "@",
        "a@b@c.de",
    ],
    *[
        '"a(b"@example.com',
        '""@example.com',
        "ann@[10.0.0.255]",
        "ann@[10.0.0.256]",
        "ann@example",
    ],
    *["ann@-a.com", "ann@a-.com", "ann@a--b.c-", "zoë@example.com", "...", f"a{EMOJI}"],
    "ab." * 20_000 + "ab@" + "ab." * 20_000 + "com",
]

PHONES = [
    *BLANKS,
    *[
        "(202) 555-0101",
        "+1 202 555 0101",
        "1-202-555-0101",
        "011 44 7700 900000",
        "00",
        "0",
        "+",
    ],
    *[
        "020 7946 0000",
        f"+44{NBSP}7700/900000",
        "N/A",
        "-",
        "++44",
        "+4",
        "12345678901234567",
    ],
    *["ext. 12", "\N{ARABIC-INDIC DIGIT ONE}" * 8],
]

TIMES = [
    *[None, "", "2018-12-31T23:59:59Z", "2019-01-01T00:00:00Z", "2020-12-31T12:00:00Z"],
    *["2024-02-29T00:00:00Z", "2024-12-31T23:59:59Z", "2025-01-01T00:00:00Z"],
    *["2025-01-04T10:00:00Z", "2025-01-06T23:59:59Z", "2025-01-08T00:00:00Z"],
    *["2025-01-07T00:00:00Z", "2025-01-07T23:59:59Z"] * 2,
    *[
        "2023-02-29T00:00:00Z",
        "2025-01-07T24:00:00Z",
        "2025-01-07 10:00:00Z",
        "2025-01-07",
    ],
    *["2025-01-07T10:00:00", "2025-01-07T10:00:00Z\n", "2025-01-07T10:00:00.5Z", "TBT"],
]

DATES = [
    *BLANKS,
    *[
        "2024-02-29",
        "2023-02-29",
        "2024",
        "12:30",
        "2024-1-5",
        "2024-01-05 10:15",
        "0000-01-01",
    ],
    *[
        "0001-01-02",
        "1582-10-10",
        "2024-01-05T10:15:00.123456789Z",
        "2024-01-05 23:59:60",
    ],
    *["2024-01-05Z", "2024-09-29 02:30:00", "2024-01-05T10:15:00.", " 2024-01-05"],
]

ARRIVALS = [
    at("2022-06-01"),
    at("2024-12-20"),
    *(at("2025-01-01") + timedelta(microseconds=offset) for offset in (-1, 0)),
    *(
        NOW - timedelta(days=days, microseconds=offset)
        for days in (0, 1, 2)
        for offset in (0, 1)
    ),
]

HASHES = [
    *BLANKS,
    "a" * 64,
    "A" * 64,
    "a" * 64 + "\n",
    "b" * 40,
    "b" * 39,
    "B" * 40 + "_12345",
]

BRANCH_CODES = ["H001", "H007", "007", "North pier 5%"]


def _make_service(service_id, active=True, kind="Bookable"):
    return {
        "id": service_id,
        "is_active": active,
        "data": kind and {"discriminator": kind},
    }


BRANCHES = [
    {"internal_property_code": code, "subscription": subscription, "services": services}
    for code, subscription, services in [
        (
            "H001",
            None,
            [
                _make_service("s1"),
                _make_service("s1"),
                _make_service("s2", False),
                None,
            ],
        ),
        (
            "H007",
            "S-1",
            [
                _make_service("s2"),
                _make_service("s1"),
                _make_service(None),
                _make_service("s3", None),
            ],
        ),
        (
            "007",
            "S-1",
            [
                _make_service("s1", kind="bookable"),
                _make_service("s2", kind=None),
                _make_service(""),
            ],
        ),
        ("North pier 5%", "S-2", [_make_service("s1")]),
        ("H100", "S-3", None),
        ("H101", "S-3", []),
    ]
]


def _make_country(
    alpha2, name, short_name, calling_code, trunk_prefix, exit_prefix, prefixes
):
    number_prefixes = prefixes and [
        entry and {"prefix": entry[0], "is_mobile": entry[1]} for entry in prefixes
    ]
    return {
        "alpha2": alpha2,
        "country_name": name,
        "short_name": short_name,
        "calling_code": calling_code,
        "trunk_prefix": trunk_prefix,
        "exit_prefix": exit_prefix,
        "number_prefixes": number_prefixes,
    }


COUNTRIES = [
    _make_country(
        "XA", "North Noneland", "Arda", "1", "1", "011", [("1", None), ("1202", True)]
    ),
    _make_country(
        "XB", "Arda", None, "1", None, None, [("1202", False), ("", True), (None, True)]
    ),
    _make_country(
        "xc", "Méra (50%)", "", "44", "0", "00", [("447", True), ("447", False), None]
    ),
    _make_country("XD", "Bord", None, "4", "", "", None),
]

COUNTRY_NAMES = [
    *BLANKS,
    "Arda",
    " arda",
    "rd",
    "None",
    "MÉRA",
    "mera",
    "%",
    "_",
    "a.da",
    "north",
]

MALFORMED_BODIES = [
    *[
        None,
        "",
        "null",
        "[]",
        "7",
        "<html>down</html>",
        "{}",
        '{"KEY":null}',
        '{"KEY":[]}',
    ],
    *['{"KEY":{"Id":"x"}}', '{"KEY":"[{}]"}', '{"KEY":[null,1,"{}",[{"Id":"x"}]]}'],
    *['{"KEY":[{"Id":"x"}]', '{"KEY":[{"Id":"x"}]} junk', '{"KEY":[{"Id":"x"}]}{}'],
    *['{"KEY":[{"Id":"x"}]}]', '{"KEY":[{"Id":"x"}]},1', '[{"KEY":[{"Id":"x"}]}]'],
    *["{'KEY':[{'Id':'x'}]}", '{"key":[{"Id":"x"}]}', '{"KEY":[{"Id":"a\tb"}]}'],
]

FILE_NAMES = [
    *[
        "SEU_FACT_SALES_3_2024_20240401_001.csv",
        "FACT_SALES_IL_001.csv",
        "DIM_ILLNESS_001.csv",
    ],
    *[
        "FACT_SALES_",
        "_IL_1.csv",
        "SEU_1.csv",
        "__x.csv",
        "OPTINS_EU_12.csv",
        "INBOUND_2024_.txt",
    ],
    *[
        "optins_1.csv",
        "Users 5%_1.csv",
        "users.csv",
        "_hidden.csv",
        ".dot",
        "PRICE_LIST_7.csv.gz",
    ],
]

LINES = [
    *["R1,2024-02-29,2,90.00,plain", "R2,2024-01-01,-999999999,-999999999.99,"] * 2,
    *[
        'R3,2024-01-01,1,0.50,"a, ""b"""',
        'R4,2024-01-01,1,1.00,""',
        "",
        "R5,2023-02-29,1,1.00,",
    ],
    *[
        "R6,2024-01-01,1,1.0,",
        'R7,2024-01-01,1,1.00,"open',
        "R8,2024-01-01,1,1.00,a\rb",
        "short",
    ],
    *["R0,0001-01-01,1,1.00,", "R0,1582-10-10,1,1.00,", "R0,0000-01-01,1,1.00,"],
    "ref,booked_on,quantity,amount,note",
    'R9,2024-01-01,1,1.00,"' + 'x""' * 20_000 + '"',
]

TABLE_NAMES = [
    f"db_raw.{name}"
    for name in (
        "fact_sales",
        "price_list_in",
        "survey_optins",
        "inbound",
        "Users 5%",
        "no_files",
    )
]

LOAD_MODES = [None, "append", "append", "replace", "replace_on_new_data"]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.any = self.random.choice

    def with_copies(self, rows):
        return rows + self.random.sample(rows, len(rows) // 8)

    def versions(self, prefix, make_row):
        keys = [
            {"id": f"{prefix}{n}", "landed_at": landed_at}
            for n in range(90)
            for landed_at in ARRIVALS
        ]
        return self.with_copies(
            [make_row() | key for key in self.random.sample(keys, 400)]
        )

    def guest(self):
        classifications = [
            None,
            [],
            [None],
            ["Black", "list"],
            ["blacklist"],
            [None, "PaymentBlacklist"],
        ]
        coordinates = [
            None,
            {"latitude": None, "longitude": None},
            {"latitude": 1.5, "longitude": -2},
        ]
        address = {
            "country_name": self.any(COUNTRY_NAMES),
            "geo": self.any(coordinates),
        }
        return {
            "guest_number": self.any([*BLANKS, "007", "-1", "1.5"]),
            "first_name": self.any(NAMES),
            "last_name": self.any(NAMES),
            "email": self.any(
                [self.any(EMAILS), f"own{self.random.randrange(400)}@example.com"]
            ),
            "phone": self.any(PHONES),
            "nationality_code": self.any([None, "XA", "XB", "xc", "XC", "XD"]),
            "birth_date": self.any(DATES),
            "loyalty_code": self.any(
                [*BLANKS, *[f"L{self.random.randrange(300)}"] * 5]
            ),
            "classifications": self.any(classifications),
            "guest_options": self.any([None, [], ["x", "DoSendMarketingEmails"]]),
            "address": self.any([None, address, address, address]),
            "created_utc": self.any(TIMES),
            "updated_utc": self.any(TIMES),
        }

    def customer_id(self):
        return self.any([None, "", f"g{self.random.randrange(120)}", "g1"])

    def reservation(self):
        amounts = [
            None,
            {},
            *({"gross_value": Decimal(value)} for value in ("-9999999999.99", "0")),
        ]
        return {
            "branch_code": self.any([*BRANCH_CODES, "H999"]),
            "service_id": self.any([None, "", "s1", "s1", "s1", "s2", "s3"]),
            "customer_id": self.customer_id(),
            "booking_state": self.any(
                [None, "started", "Started", "Enquired", "Canceled"]
            ),
            "adult_count": self.any([None, 0, 1, 3, 4]),
            "amount": self.any(amounts),
            "notes": self.any([*NAMES, "a\r\nb\N{LINE SEPARATOR}"]),
            **{
                f"{name}_utc": self.any(TIMES)
                for name in ("start", "end", "created", "updated")
            },
        }

    def record(self, entity):
        prices = [None, 1.005, -2.675, 12, 1e2, 0.994]
        choices = {
            "Companies": {"Name": NAMES, "Address": [None, "?", {}, {"City": "Zoë"}]},
            "Rates": {
                "ServiceId": [None, "", "s1", "s2"],
                "IsActive": [None, True, False],
            },
            "AccountingItems": {
                "Amount": [None, *({"GrossValue": price} for price in prices)]
            },
            "Bills": {
                "Number": [None, "007"],
                "LegacyRef": ["", "T1"],
                "DueUtc": TIMES,
            },
        }[entity]
        timestamp_fields = {
            "Companies": ["CreatedUtc", "UpdatedUtc"],
            "Rates": [],
            "AccountingItems": ["ConsumedUtc", "ClosedUtc"],
            "Bills": ["CreatedUtc", "ClosedUtc"],
        }[entity]
        choices |= dict.fromkeys(timestamp_fields, TIMES) | {
            "Id": [None, "r1", "r2", "r3"],
            "id": ["another field"],
            "CustomerId": [self.customer_id()],
            "Mixed `up`.x": [None, 1, 1.5, "1", True, [], {}],
            "Tags": [[], ["a"], None],
        }
        return {
            name: self.any(values)
            for name, values in choices.items()
            if self.random.random() < 0.85
        }

    def response(self, index):
        entity = self.any(["Companies", "Rates", "AccountingItems", "Bills"])
        elements = [self.any([None, 7, *[self.record(entity)] * 8]) for _ in range(8)]
        body = json.dumps({entity: elements}, indent=self.any([None, 1]))
        malformed_body = self.any(MALFORMED_BODIES)
        return {
            "response_id": index - 3,
            "request_id": self.random.randrange(150),
            "branch_code": self.any([*BRANCH_CODES, "H999"]),
            "entity": entity,
            "attempt": self.any([1, 2, 3, 4]),
            "http_status": self.any([None, 500, 200, 200, 200, 200]),
            "body": self.any(
                [f" {body}\n", malformed_body and malformed_body.replace("KEY", entity)]
            ),
            "landed_at": self.any(ARRIVALS),
        }

    def fills(self, make_row):
        def make_submission(index):
            age_seconds = self.any(
                [-1, 0, 1, 300, 301, 600, 601, 86_400 * 9, 26_240_401, 26_240_400]
            )
            submitted_at = NOW - timedelta(seconds=age_seconds)
            delay = timedelta(
                seconds=self.any([-1.5, 0, 0.999999, 1, 300, 86_400 * 40])
            )
            timestamps = {
                "epoch_time": int(submitted_at.timestamp()),
                "received_at": submitted_at + delay,
            }
            return {
                "fill_id": index - 3,
                "email": self.any(EMAILS),
                **timestamps,
                **make_row(),
            }

        return self.with_copies([make_submission(index) for index in range(900)])

    def signup(self):
        return {
            "first_name": self.any(NAMES),
            "last_name": self.any(NAMES),
            "marketing_optin_2": self.any([None, "1", "1", " 1", "true", "0"]),
            "account_hash": self.any(HASHES),
            "device_hash": self.any(HASHES),
        }

    def quiz(self):
        edge_case_phones = [
            None,
            "2025550101",
            '+1abc"efgh\\j',
            "+1" + EMOJI * 10,
            "+120255501011",
        ]
        phone = f"+1202555{self.random.randrange(150):04}"
        session_key = f"{self.random.getrandbits(159):040x}_12345"
        return {
            "phone_number": self.any([self.any(edge_case_phones), phone, phone, phone]),
            "marketing_consent": self.any(
                [None, " YES ", "\tyes", "No", "y", "1", "0", "TRUE"]
            ),
            "sms_opt_in": self.any([None, "0", "1 ", *["1"] * 9]),
            "is_unsubscribed": self.any([None, 0, 0, 1]),
            "session_key": self.any([self.any(HASHES), session_key]),
        }

    def file(self):
        system = self.any(
            ["CRM", "PRICE", "POLL", "POLL", "BI", "KIOSK", "CLAIMS", "crm"]
        )
        folder = f"Landing/dx_{system}_{self.any(['test', *['prod'] * 6])}_Landing"
        line_ending = self.any(["\n", "\r\n"])
        lines = self.random.choices(LINES, k=self.any([0, 0, 1, 2, 9]))
        text = line_ending.join(lines) + self.any(["", "", line_ending, "\r"])
        return {
            "object_key": f"{self.any(['', '', 'old/'])}{folder}/{self.any(FILE_NAMES)}",
            "size_bytes": len(text.encode()),
            "last_modified": self.any(ARRIVALS),
            "file_text": text,
        }

    def source(self, index, keys):
        mode = self.any(LOAD_MODES)
        incremental = self.any([None, False, True, True, True])
        return {
            "source_name": f"load_{index}",
            "table_name": self.any(TABLE_NAMES),
            "load_mode": mode,
            "mode_tobe": self.any([mode, mode, self.any(LOAD_MODES)]),
            "incremental": incremental,
            "incremental_tobe": self.any([incremental, incremental, True, None]),
            "files_to_process": self.any([None, -1, 0, 1, 1, 3, 2**31 - 1]),
            "last_path": self.any(
                [None, "", "Landing/dx_K", "zzz", *self.random.sample(keys, 4)]
            ),
        }

    def tables(self):
        files = {file["object_key"]: file for file in (self.file() for _ in range(400))}
        gender_by_name = {
            "ann": "Female",
            "bo": None,
            "zoë": "Female",
            "x" * 19: "Male",
            "x" * 20: "Male",
        }
        row_counts = dict(
            zip([*TABLE_NAMES[1:], "db_raw.other"], [None, 0, 1, 8, 9, 2], strict=True)
        )
        return {
            "branches": BRANCHES,
            "countries": COUNTRIES,
            "given_names": [
                {"given_name": name, "gender": gender}
                for name, gender in gender_by_name.items()
            ],
            "guests": self.versions("g", self.guest),
            "reservations": self.versions("r", self.reservation),
            "api_responses": [self.response(index) for index in range(300)],
            "signup_forms": self.fills(self.signup),
            "quiz_forms": self.fills(self.quiz),
            "landed_files": list(files.values()),
            "ingest_sources": [self.source(index, list(files)) for index in range(90)],
            "table_stats": [
                {"table_name": name, "row_count": count}
                for name, count in row_counts.items()
            ],
            "added_sources": [
                self.source(n, list(files)) | {"source_id": n} for n in range(12)
            ],
        }


def write_data_set(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the tables as Parquet using the sample data's schemas, and copy its rule configuration."""
    sample_dir = Path(get_data_set_path("sf0.001"))
    pq.write_table(
        pq.read_table(sample_dir / "rule_config.parquet"),
        output_dir / "rule_config.parquet",
    )
    for name, rows in tables.items():
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table except the rule configuration."""
    return _EdgeCaseGenerator(seed).tables()
