"""Round-trip tests for random synthetic records serialized with Python's csv and json modules."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta, timezone
from random import Random

from changeweir import party
from changeweir.frames import create_dataframe
from changeweir.sources.csv_records import parse_lines, read_files
from changeweir.sources.json_messages import parse_messages
from tests.odd_data import CSV_HEADER
from tests.support import to_multiset

CSV_FIELDS = CSV_HEADER.split(",")
CHARACTERS = '"",,\\ \t#\'a0é\x00﻿￾￿ \U0001f600'
STRAY_QUOTE_LINES = [
    'stray,"never closed',
    'stray,"a"b,c',
    'stray,a"b",,,,,"',
    'stray,""",,,,,',
]


def text(rng: Random) -> str:
    return "".join(rng.choices(CHARACTERS, k=rng.randint(1, 5)))


def time(rng: Random) -> datetime:
    return datetime(1500, 1, 1) + timedelta(seconds=rng.randrange(2 * 10**10))


def record(rng: Random, dob: date | str) -> tuple:
    is_deleted = rng.choice([True, False])
    values = (text(rng), time(rng), text(rng), dob, text(rng), is_deleted, time(rng))
    return tuple(None if rng.random() < 0.2 else value for value in values)


def format_csv_line(rng: Random, values: tuple) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def test_csv_records_round_trip_despite_adjacent_malformed_lines(spark, tmp_path):
    rng = Random(0)
    records = [record(rng, time(rng).date()) for _ in range(3000)]
    lines = [
        format_csv_line(rng, values) for values in records
    ] + STRAY_QUOTE_LINES * 100
    rng.shuffle(lines)
    (tmp_path / "drop.csv").write_bytes("\n".join([CSV_HEADER, *lines]).encode())
    lines_df = create_dataframe(
        spark, enumerate(lines, start=2), "line_no bigint, line_text string"
    )
    file_df = read_files(spark, [tmp_path / "drop.csv"], party.CSV_SCHEMA)
    for parsed_df in (parse_lines(lines_df, party.CSV_SCHEMA), file_df):
        valid_df = parsed_df.filter("party_key IS DISTINCT FROM 'stray'").select(
            *CSV_FIELDS, "problem"
        )
        assert to_multiset(valid_df) == to_multiset(
            (*values, None) for values in records
        )


def test_json_messages_round_trip_and_truncated_payloads_are_malformed(spark):
    rng = Random(0)

    def format_in_random_timezone(utc_time: datetime) -> str:
        tz = timezone(timedelta(minutes=15 * rng.randint(-48, 56)))
        return utc_time.replace(tzinfo=timezone.utc).astimezone(tz).isoformat()

    def make_payload(values: tuple) -> str:
        fields = dict(
            rng.sample(list(zip(CSV_FIELDS, values, strict=True)), len(CSV_FIELDS))
        )
        return json.dumps(
            fields, default=format_in_random_timezone, ensure_ascii=rng.random() < 0.5
        )

    records = [record(rng, text(rng)) for _ in range(1000)]
    payloads = [make_payload(values) for values in records]
    truncated = [payload[: rng.randrange(len(payload))] for payload in payloads]
    messages_df = create_dataframe(spark, zip(payloads + truncated), "payload string")
    parsed_df = parse_messages(messages_df, party.CHANGE_SCHEMA)
    expected = [(False, *values) for values in records] + [
        (True, *[None] * len(CSV_FIELDS))
    ] * len(truncated)
    assert to_multiset(parsed_df.drop("payload")) == to_multiset(expected)
