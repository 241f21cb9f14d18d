"""CSV ingestion from files on disk. All test data, including the malformed lines, is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from changeweir import party
from changeweir.errors import ChecksFailedError, EmptyInputError, MalformedInputError
from changeweir.frames import create_dataframe
from changeweir.jobs import csv_ingest
from changeweir.jobs.schema_evolution import SchemaEvolutionLoader
from changeweir.party import CSV_SCHEMA
from changeweir.sources.csv_records import parse_lines, read_files
from changeweir.sources.datasets import SCHEMAS
from changeweir.sources.day_folders import DatePartitionFolders
from changeweir.sources.tables import FolderTable
from tests.odd_data import CSV_HEADER, MALFORMED_LINES, VALID_LINES
from tests.support import to_multiset, crashing, settings

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (18, 19, 20))


@pytest.fixture
def landing(folder) -> DatePartitionFolders:
    return DatePartitionFolders(folder / "landing", csv_ingest.DROP_DATE)


@pytest.fixture
def raw(folder) -> FolderTable:
    return csv_ingest.raw_table(folder / "raw", CSV_SCHEMA)


def record(key: str, hour: int = 10) -> str:
    return f"{key},2024-03-18 {hour}:00:00,Ada,1990-01-01,US,false,2024-03-18 20:00:00"


def drop(
    landing: DatePartitionFolders, day: date, *lines: str, ending: str = "\n"
) -> None:
    partition_dir = Path(str(landing.folder(day)))
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "changes.csv").write_bytes(
        ending.join([CSV_HEADER, *lines]).encode()
    )


def make_numbered_lines_df(spark, lines: list[str]):
    rows = [
        (MONDAY, "a.csv", line_number, line)
        for line_number, line in enumerate([CSV_HEADER, *lines], 1)
    ]
    return create_dataframe(spark, rows, SCHEMAS["delta_csv_lines"])


@pytest.mark.parametrize(
    "lines, faults",
    [
        ([CSV_HEADER, *[record("a")] * 40], []),
        ([CSV_HEADER, "", ""], ["no_records"]),
        ([f"{CSV_HEADER},extra", *[CSV_HEADER] * 40], ["schema_mismatch"]),
        (["", CSV_HEADER, record("a")], ["schema_mismatch"]),
        ([], ["no_files"]),
    ],
)
def test_preflight_finds_header_of_file_split_across_partitions(
    spark, landing, lines, faults
):
    Path(str(landing.folder(MONDAY))).mkdir(parents=True)
    Path(str(landing.folder(MONDAY) / "changes.csv")).write_text("\n".join(lines))
    failed_checks = []
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        try:
            csv_ingest.assert_drop_ready(landing, MONDAY, CSV_SCHEMA)
        except ChecksFailedError as error:
            failed_checks = error.failed
    assert failed_checks == faults


def test_load_casts_fields_and_preserves_string_values(landing, raw):
    line = ' k ,2024-03-18 10:00:00,"Lee, ""Al"" \\",1990-01-01,"",TRUE,'
    drop(landing, MONDAY, line, ending="\r\n")
    csv_ingest.load_drop(landing, MONDAY, CSV_SCHEMA, raw)
    values = (
        " k ",
        datetime(2024, 3, 18, 10),
        'Lee, "Al" \\',
        date(1990, 1, 1),
        None,
        True,
        None,
    )
    assert to_multiset(raw.read()) == to_multiset([(MONDAY, *values)])


def test_load_is_idempotent_and_writes_requested_file_count(landing, raw):
    drop(landing, MONDAY, *[record("same")] * 30)
    assert csv_ingest.load_drop(landing, MONDAY, CSV_SCHEMA, raw, files=3)
    assert not csv_ingest.load_drop(landing, MONDAY, CSV_SCHEMA, raw, files=3)
    assert (raw.read().count(), raw.files().count()) == (30, 3)


def test_invalid_day_is_skipped_until_fixed_without_blocking_other_days(landing, raw):
    drop(landing, MONDAY, record("a"))
    drop(landing, TUESDAY, record("b"), record("c", hour=25))
    drop(landing, WEDNESDAY)
    errors_by_day = csv_ingest.load_drops(landing, CSV_SCHEMA, raw)
    assert {day: type(error) for day, error in errors_by_day.items()} == {
        TUESDAY: MalformedInputError,
        WEDNESDAY: EmptyInputError,
    }
    assert "changes.csv: source_updated_at" in str(errors_by_day[TUESDAY])
    assert to_multiset(raw.read().select(party.KEY)) == to_multiset([("a",)])
    drop(landing, TUESDAY, record("b"), record("c"))
    assert list(csv_ingest.load_drops(landing, CSV_SCHEMA, raw)) == [WEDNESDAY]
    assert raw.read().count() == 3


def test_read_files_keeps_raw_text_of_malformed_lines(spark, landing):
    problems_by_line = {
        'k,,"Lee, ""Al""",1990-1-1,,,': "dob",
        'k,"too, few"': "field_count",
    }
    drop(landing, MONDAY, record("sound"), *problems_by_line)
    records_df = read_files(spark, [landing.folder(MONDAY)], CSV_SCHEMA)
    assert dict(records_df.select("line_text", "problem").collect()) == {
        None: None,
        **problems_by_line,
    }


def test_missing_day_raises_empty_input_error(landing, raw):
    with pytest.raises(EmptyInputError, match="No files"):
        csv_ingest.load_drop(landing, MONDAY, CSV_SCHEMA, raw)


def test_every_line_is_either_loaded_or_quarantined(spark, folder, raw):
    quarantine = FolderTable(folder / "quarantine", csv_ingest.BAD_LINE_SCHEMA)
    lines_df = make_numbered_lines_df(spark, [*VALID_LINES, *MALFORMED_LINES])
    for _ in range(2):
        csv_ingest.load_lines(lines_df, CSV_SCHEMA, raw, quarantine, "monday")
    assert raw.read().count() == len([line for line in VALID_LINES if line])
    assert to_multiset(quarantine.read().select("line_text")) == to_multiset(
        zip(MALFORMED_LINES)
    )


def test_daily_pipeline_recovers_from_crash_and_is_idempotent(folder, landing, raw):
    quarantine = csv_ingest.quarantine_table(folder / "quarantine", CSV_SCHEMA)
    curated = party.curated_table(folder / "curated", CSV_SCHEMA)
    drop(landing, MONDAY, record("a", 12), record(""), "too,few")
    drop(landing, TUESDAY, record("a", 11), record("b", 21))

    def run_pipeline() -> list[date]:
        tables = raw, quarantine, curated
        return csv_ingest.curate_drops(landing, CSV_SCHEMA, party.HARD_RULES, *tables)

    with crashing(raw, "append_each"):
        run_pipeline()
    assert run_pipeline() == [MONDAY, TUESDAY]
    assert run_pipeline() == []
    assert raw.read().count() == 4
    reasons = ["party_key_null", "field_count", "ingested_before_source"]
    assert to_multiset(quarantine.read().select("reason")) == to_multiset(zip(reasons))
    current_df = curated.read().select(party.KEY, "source_updated_at")
    assert to_multiset(current_df) == to_multiset([("a", datetime(2024, 3, 18, 12))])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_carriage_return_is_preserved_with_either_line_ending(
    spark, landing, raw, ending
):
    lines = [
        'a,,"x\ry",,,,2024-03-18 20:00:00',
        "",
        "b,,,,,,",
        'c,,,,,,"2024-03-18 20:00:00"',
        "",
    ]
    drop(landing, MONDAY, *lines, ending=ending)
    csv_ingest.assert_drop_ready(landing, MONDAY, CSV_SCHEMA)
    csv_ingest.load_drop(landing, MONDAY, CSV_SCHEMA, raw)
    assert to_multiset(raw.read().select("name")) == to_multiset(
        [("x\ry",), (None,), (None,)]
    )
    parsed_df = parse_lines(make_numbered_lines_df(spark, lines), CSV_SCHEMA).filter(
        "problem IS NULL"
    )
    assert to_multiset(parsed_df.select(*raw.schema.names)) == to_multiset(raw.read())


def test_file_count_scales_with_input_size_unless_specified(landing, raw, monkeypatch):
    monkeypatch.setattr(csv_ingest, "TEXT_BYTES_PER_FILE", 1000)
    for day, num_files, expected in [(MONDAY, 2, 2), (TUESDAY, None, 7)]:
        drop(landing, day, *100 * [record("a")])
        csv_ingest.load_drop(landing, day, CSV_SCHEMA, raw, num_files)
        assert len(raw.read_loads([day]).inputFiles()) == expected


def test_schema_evolution_adds_approved_columns_and_rejects_incompatible_files(
    spark, folder, landing
):
    drop(landing, MONDAY, record("a"))
    drop(landing, TUESDAY, record("b"), f"{record('c')},web")
    for name, extra_columns in {
        "wide 1": ",channel",
        "twice": ",channel,channel",
        "new": ",age",
    }.items():
        csv_text = f"{CSV_HEADER}{extra_columns}\n{record(name)}{extra_columns}"
        Path(str(landing.folder(TUESDAY)), f"{name}.csv").write_text(csv_text)
    loader = SchemaEvolutionLoader(folder / "tables", CSV_SCHEMA, ["channel", "unused"])
    loader.load(landing, MONDAY)
    initial_files = loader.raw().read().inputFiles()
    assert "channel" not in loader.raw().schema.names

    with crashing(loader.bad_lines, "append"):
        loader.load_all(landing)
    assert [loader.load_all(landing), loader.load_all(landing)] == [[TUESDAY], []]
    raw_df = loader.raw().read()
    expected = [("a", None), ("b", None), ("wide 1", "channel")]
    assert to_multiset(raw_df.select(party.KEY, "channel")) == to_multiset(expected)
    assert set(initial_files) < set(raw_df.inputFiles())
    assert to_multiset(loader.schema_changes.read()) == to_multiset(
        [(TUESDAY, "channel")]
    )
    assert (loader.refused_files.read().count(), loader.bad_lines.read().count()) == (
        2,
        1,
    )
