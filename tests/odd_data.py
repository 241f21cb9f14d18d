"""Small test tables of edge-case values. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_sample_data_dir

MIB = 1024 * 1024
CSV_HEADER = "party_key,source_updated_at,name,dob,country,is_deleted,ingested_at"

# The last two keys sort in opposite order by code point and by UTF-16 code unit.
KEYS = [None, "", " ", "a", "A", "a ", "null", "é", "é", "￮", "\U0001f600"]
NAMES = [
    None,
    "",
    "  ",
    "Ada",
    " ada ",
    "ADA\t",
    "Éva",
    "éva",
    'O"Neil, \\',
    "two\nlines",
]
COUNTRIES = [None, "", "us", " US", "NA", "XX", *["US", "IN", "UK", "CA"] * 3]
VALID_DOBS = ["1990-01-01", "2024-02-29", "2024-12-31", "1900-01-01"]
INVALID_DOBS = [
    "",
    "1990",
    "1990-1-1",
    " 1990-01-01",
    "1990-01-01\n",
    "1990-01-01T00",
    "2023-02-29",
    "2025-01-01",
    "1899-12-31",
    "1582-10-10",
    "0000-01-01",
    "١٩٩٠-01-01",
]
DOBS = [None, *INVALID_DOBS, *VALID_DOBS * 5]
DELETE_FLAGS = [None, True, False, False]
TIMESTAMPS = [
    None,
    datetime(1500, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 0, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 12),
    datetime(9999, 12, 31, 23, 59, 59),
]

VALID_LINES = [
    "k1,2024-03-16 10:00:00,Ada,1990-01-01,US,false,2024-03-16 10:00:00",
    "k1,2024-03-16 10:00:00,Ada,1990-01-01,US,TRUE,2024-03-16 10:00:00",
    'k2,2024-03-10 02:30:00,"Lee, ""Al""",1500-02-28,XX,False,',
    '"k3","2024-03-16 10:00:00","","1990-01-01","","true","2024-03-16 09:59:59"',
    " k4 ,2024-03-16 10:00:00,back\\slash\\,,  ,,2024-03-16 10:00:01",
    'k5,2024-03-16 10:00:00,"ends in \\",,"""",,',
    '#k6,2024-03-16 10:00:00,"""""",,NULL,,',
    "party_key,2024-03-16 10:00:00,\U0001f600\tx,,,,",
    "k\uffff,2024-03-16 10:00:00,\ufffe1\uffff0\ufffe,,,,",
    f"k7,2024-03-16 10:00:00,{'long ' * 3000},,,,",
    ",,,,,,",
    "",
]
MALFORMED_LINES = [
    CSV_HEADER,
    "   ",
    "k8",
    '""',
    ",,,,,",
    ",,,,,,,",
    "k8,2024-03-16 10:00:00,Ada,1990-01-01,US,false,2024-03-16 10:00:00,extra",
    "k8,2024-03-16T10:00:00,Ada,1990-1-1,US,yes,",
    "k8,2024-03-16 24:00:00,Ada,,,,",
    "k8,2024-03-16 10:00:60,Ada,,,,",
    "k8,2024-03-16 10:00:00.5,Ada,,,,",
    "k8,,Ada,2023-02-29,,,",
    "k8,,Ada, ,,,",
    "k8,,Ada,,, true,",
    "k8,,Ada,,,1,",
    "k8,,Ada,,,,2024-03-16",
]

ISO_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    "2024-02-30T10:00:00Z",
    "2024-03-16T25:00:00Z",
    *[
        "2024-03-16T10:00:00Z",
        "2024-03-16T15:30:00+05:30",
        "2024-03-15T23:00:00.25-11:00",
    ]
    * 4,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"party_key": "a"}]',
    "{",
    '{"party_key": "a"',
    '{"party_key": "a", "name": "cut of',
    '{"party_key": "a", "other": {"deep": [1, ',
    '{"party_key": "a", "is_deleted": tru}',
    "{'party_key': 'a'}",
    '{"party_key": "raw\ttab"}',
]
PAYLOADS_WITHOUT_KNOWN_FIELDS = [
    "{}",
    ' {"": 1} ',
    '{"nested": {"party_key": "a"}}',
    '{"PARTY_KEY": "a"}',
]


def _random_key(rng: Random):
    return rng.choice(["hot", rng.choice(KEYS), f"k{rng.randrange(150)}"])


def _random_change(rng: Random) -> tuple:
    value_pools = (TIMESTAMPS, NAMES, DOBS, COUNTRIES, DELETE_FLAGS, TIMESTAMPS)
    return (_random_key(rng), *map(rng.choice, value_pools))


def _shuffle_with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def _make_clean_batch(batch_id: int, unnamed: int = 0) -> list[tuple]:
    timestamp = datetime(2024, 3, 16, 10)
    return [
        (
            batch_id,
            key,
            timestamp,
            None if n < unnamed else "",
            [None, *VALID_DOBS][n % 5],
            None,
            timestamp,
        )
        for n, key in enumerate(KEYS[1:])
    ]


def _make_dirty_batch(rng: Random, batch_id: int) -> list[tuple]:
    return [
        (batch_id, *row[:5], row[6]) for row in [_random_change(rng) for _ in range(40)]
    ]


def _make_csv_lines() -> list[tuple]:
    files = {
        (15, "a.csv"): [CSV_HEADER, *VALID_LINES],
        (16, "a b=%,{x}*.csv"): [CSV_HEADER, *VALID_LINES * 2],
        (16, "_hidden.csv.gz"): ["", *VALID_LINES[:3]],
        (17, "a.csv"): [CSV_HEADER, *VALID_LINES, *MALFORMED_LINES],
        (18, "a.csv"): [CSV_HEADER, ""],
        (19, "a.csv"): [f"{CSV_HEADER},extra", VALID_LINES[0]],
        (21, "a.csv"): [CSV_HEADER, VALID_LINES[0], CSV_HEADER],
        (22, "a.csv"): [CSV_HEADER, VALID_LINES[0], " "],
    }
    rows = [
        (date(2024, 3, day), file_name, line_number, line)
        for (day, file_name), lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    return [*rows, (date(2024, 3, 23), "headless.csv", 5, VALID_LINES[2])]


def _make_messages(rng: Random) -> list[tuple]:
    def make_payload() -> str:
        value_pools = (
            ISO_TIMESTAMPS,
            NAMES,
            DOBS,
            COUNTRIES,
            [*DELETE_FLAGS, "true", 1, [True]],
            ISO_TIMESTAMPS,
        )
        values = [_random_key(rng), *map(rng.choice, value_pools), {"name": "inner"}]
        fields = list(zip([*CSV_HEADER.split(","), "extra"], values, strict=True))
        return json.dumps(dict(rng.sample(fields, rng.choice([7, 8]))))

    payloads = [
        *MALFORMED_PAYLOADS,
        *PAYLOADS_WITHOUT_KNOWN_FIELDS,
        *[make_payload() for _ in range(150)] * 2,
    ]
    return [
        (n % 3, n // 3, rng.choice(TIMESTAMPS[3:7]), payload)
        for n, payload in enumerate(payloads)
    ]


def _random_extract_row(rng: Random) -> tuple:
    return (
        rng.choice([None, -1, 0, 7, 7, 7, 2**62, rng.randrange(30)]),
        date(2024, 3, rng.choice([9, 10, 12])),
        rng.choice([1, 2]),
        rng.choice(NAMES),
        rng.choice(COUNTRIES),
        rng.choice([None, "", "retail"]),
        rng.choice([None, Decimal("-0.01"), Decimal("99999999999999.99")]),
        rng.choice(TIMESTAMPS[:5]),
    )


def _make_runs() -> list[tuple]:
    def make_run(run_id: str, day: int, revision: int, hour: int) -> tuple:
        return (
            run_id,
            date(2024, 3, day),
            revision,
            datetime(2024, 3, 10) + timedelta(hours=hour),
        )

    return [
        make_run("no files", 11, 1, 0),
        make_run("b", 10, 1, 2),
        make_run("a", 10, 2, 2),
        make_run("", 9, 2, 3),
        make_run("it's/a=retry", 9, 2, 4),
        make_run("back", 9, 1, 5),
        make_run("no revision", 9, 3, 6),
    ]


def _random_lake_file(rng: Random, file_id: int) -> tuple:
    stats = {
        "num_records": rng.choice([None, 0, 5]),
        "min_key": rng.choice(KEYS),
        "max_key": rng.choice(KEYS),
    }
    return (
        f"file-{file_id}",
        rng.choice(["events"] * 12 + ["Events", "", f"lone-{file_id}"]),
        rng.choice([None, date(2024, 3, 1), date(2024, 3, 2)]),
        rng.choice([0, 1, 50 * MIB, 100 * MIB, 100 * MIB + 1, 128 * MIB, 2**40]),
        rng.choice(TIMESTAMPS[1:]),
        rng.choice([None, stats, stats, stats]),
    )


def _rules() -> list[tuple]:
    def make_rule(
        name,
        column,
        kind,
        action,
        mostly="1",
        values=None,
        min_date=None,
        max_date=None,
    ) -> tuple:
        return name, column, kind, values, min_date, max_date, Decimal(mostly), action

    early_date = date(999, 1, 1)
    leap_day = date(2024, 2, 29)
    return [
        make_rule("keyed", "party_key", "not_null", "drop"),
        make_rule("Flagged.`odd` name", "is_deleted", "not_null", "warn", "0.5"),
        make_rule(
            "listed", "country", "in_set", "quarantine", "0.2", ["US", None, "", "it's"]
        ),
        make_rule("no list", "name", "in_set", "unheard of", "0"),
        make_rule("empty list", "dob", "in_set", "warn", values=[]),
        make_rule("any date", "dob", "date_between", "warn", "0.001"),
        make_rule(
            "",
            "dob",
            "date_between",
            "quarantine",
            min_date=early_date,
            max_date=leap_day,
        ),
        make_rule(
            "reversed",
            "dob",
            "date_between",
            "DROP",
            min_date=date(2001, 1, 1),
            max_date=date(2000, 1, 1),
        ),
        make_rule("wrong case", "Country", "not_null", "drop"),
        make_rule("wrong type", "ingested_at", "date_between", "drop"),
        make_rule("wrong kind", "name", "matches", "drop"),
    ]


def _random_order(rng: Random, order_key: int) -> tuple:
    value_pools = (
        [None, 1, 2, 3],
        [None, "O"],
        [None, 1.5],
        TIMESTAMPS[:5],
        [None, "1-URGENT"],
    )
    return (order_key, *map(rng.choice, value_pools))


def _random_line_item(rng: Random) -> tuple:
    line_number = rng.choice([None, 1, 2])
    ship_date = rng.choice(TIMESTAMPS[:3])
    return (
        rng.randrange(15),
        1,
        1,
        line_number,
        1.0,
        1.0,
        0.0,
        0.0,
        "N",
        "O",
        ship_date,
    )


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return edge-case rows by table name, with values in schema column order."""
    rng = Random(seed)
    feed = [
        *_make_clean_batch(-3),
        *_make_clean_batch(2, unnamed=1),
        *_make_clean_batch(9, unnamed=2),
        *_make_clean_batch(10),
        *_make_dirty_batch(rng, 11),
        *_make_clean_batch(12) * 2,
        *_make_clean_batch(2**40),
    ]
    resends = [
        *_make_dirty_batch(rng, 2),
        *_make_clean_batch(9),
        *_make_dirty_batch(rng, 11),
    ]
    return {
        "party_deltas": _shuffle_with_duplicates(
            rng, [_random_change(rng) for _ in range(900)]
        ),
        "party_curated": _shuffle_with_duplicates(
            rng, [_random_change(rng) for _ in range(250)]
        ),
        "party_feed": feed,
        "party_feed_resends": resends,
        "delta_csv_lines": _make_csv_lines(),
        "party_messages": _shuffle_with_duplicates(rng, _make_messages(rng)),
        "client_extracts": _shuffle_with_duplicates(
            rng, [_random_extract_row(rng) for _ in range(200)]
        ),
        "load_runs": _make_runs(),
        "lake_files": [_random_lake_file(rng, file_id) for file_id in range(1400)],
        "country_ref": [("US", "Americas", 1), ("NA", None, 3), ("", "nowhere", None)],
        "quality_rules": _rules(),
        "orders": [_random_order(rng, order_key) for order_key in range(60)],
        "lineitem": [_random_line_item(rng) for _ in range(60)],
    }


def make_empty_tables() -> dict[str, list[tuple]]:
    return {name: [] for name in make_edge_case_tables()}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet using the sample data's schema, and return the directory."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{get_sample_data_dir('sf0.001')}/{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
