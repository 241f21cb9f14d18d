"""End-to-end tests for the CLI commands on synthetic data, invoked as a scheduler would."""

from __future__ import annotations

import json
import logging
from decimal import Decimal
from uuid import uuid4

import pytest

from changeweir import party
from changeweir.cli import EXIT_DATA_ERROR, main
from changeweir.cli.options import read_dataset
from changeweir.frames import create_dataframe
from changeweir.jobs.client_load import client_table
from changeweir.party import LAYERS
from changeweir.plans.sizing import session_settings
from changeweir.sources.catalog import create_namespace
from changeweir.sources.datasets import SCHEMAS
from changeweir.sources.json_messages import MESSAGE_SCHEMA
from tests.odd_data import CSV_HEADER, VALID_LINES
from tests.support import (
    at,
    to_multiset,
    change,
    changes,
    make_feed_df,
    make_feed_row,
    settings,
)


@pytest.fixture
def run(spark, folder, caplog):
    """Yield a CLI runner that expands ``@`` to the test directory and returns the exit code."""
    with settings(spark, session_settings()), caplog.at_level(
        logging.INFO, "changeweir"
    ):
        yield lambda command: main(
            [arg.replace("@", f"{folder}/") for arg in command.split()]
        )


def read_party_keys(path) -> list[str]:
    return sorted(
        row.party_key for row in read_dataset(path.spark, str(path)).collect()
    )


def test_csv_commands(run, folder, tmp_path):
    for day, line in {"2024-03-16": VALID_LINES[0], "2024-03-17": "too,few"}.items():
        (tmp_path / f"in/drop_date={day}").mkdir(parents=True)
        (tmp_path / f"in/drop_date={day}/changes.csv").write_text(
            f"{CSV_HEADER}\n{line}\n"
        )
    assert run("preflight --landing @in --day 2024-03-16") == 0
    assert run("preflight --landing @in --day 2024-03-18") == EXIT_DATA_ERROR
    assert run("load-csv --landing @in --table @raw --day 2024-03-16") == 0
    assert run("load-csv --landing @in --table @raw") == EXIT_DATA_ERROR
    assert run("curate-csv --landing @in --tables @chain") == 0
    assert run("backfill --input @raw --tables @filled --day-column drop_date") == 0
    for table in ("raw", "chain/curated", "filled/curated"):
        assert read_party_keys(folder / table) == ["k1"]
    assert run("curate --input-table @raw --output-table from_csv --buckets 2") == 0
    assert to_multiset(folder.spark.table("from_csv").select(party.KEY)) == to_multiset(
        [("k1",)]
    )


def test_loads_and_maintains_catalog_tables(run, spark, folder, tmp_path):
    for day, (header, row_suffix) in {
        16: (CSV_HEADER, ""),
        17: (f"{CSV_HEADER},channel", ",web"),
    }.items():
        (tmp_path / f"in/drop_date=2024-03-{day}").mkdir(parents=True)
        csv_text = f"{header}\n{VALID_LINES[0]}{row_suffix}"
        (tmp_path / f"in/drop_date=2024-03-{day}/a.csv").write_text(csv_text)
    create_namespace("commands", folder / "out")
    evolve_command = "evolve-csv --landing @in --tables @out --approved channel"
    assert run(f"{evolve_command} --namespace commands") == 0
    assert run("maintain --tables commands.raw --history @history --file-limit 1") == 0
    raw_df = spark.table("commands.raw")
    assert to_multiset(raw_df.select(party.KEY, "channel")) == to_multiset(
        [("k1", None), ("k1", "web")]
    )
    assert read_dataset(spark, f"{folder}/history").first().files_removed == 2
    raw_df.repartition(2).write.partitionBy(party.KEY).saveAsTable("commands.by_key")
    assert run("compact-partitions --table commands.by_key --file-limit 1") == 0
    assert len(spark.table("commands.by_key").inputFiles()) == 1


def test_reports_read_catalog_tables_written_by_stream(run, spark, folder):
    changes(spark, change("a"), change(None)).write.parquet(str(folder / "in"))
    create_namespace("streamed", folder / "out")
    stream_command = (
        "stream-layers --input @in --tables file://@out --checkpoint @checkpoint"
    )
    assert run(f"{stream_command} --namespace streamed") == 0
    assert run("reports --namespace streamed --output file://@reports") == 0
    counts_df = read_dataset(spark, f"file://{folder}/reports/layer_counts").orderBy(
        "layer_order"
    )
    assert [row.record_count for row in counts_df.collect()] == [2, 2, 1, 1, 1]


def test_replay(run, spark, folder):
    make_feed_df(spark, make_feed_row(1, "a"), make_feed_row(2, "b")).write.parquet(
        str(folder / "first")
    )
    make_feed_df(spark, make_feed_row(3, "c")).write.parquet(str(folder / "second"))
    assert run("replay --input @first --tables @out") == 0
    assert run("replay --input @second --tables @out --withdraw 1") == 0
    assert read_party_keys(folder / "out" / LAYERS.gold) == ["b", "c"]


def test_load_clients(run, spark, folder):
    spark.range(2).toDF("client_id").write.parquet(str(folder / "in/date=2024-03-09"))
    command = (
        "load-clients --landing @in --table @clients --run-id first --environment test"
    )
    assert run(f"{command} --run-date 2024-03-09") == 0
    assert run(f"{command} --run-date 2024-03-10") == 0
    clients_df = client_table(folder / "clients").read().select("client_id", "run_id")
    assert to_multiset(clients_df) == to_multiset([(0, "first"), (1, "first")])


def test_validate_then_compact(run, spark, folder, capsys):
    changes(spark, change("a", country="XX"), change("b")).write.parquet(
        str(folder / "good")
    )
    changes(spark, change(None)).write.parquet(str(folder / "bad"))
    assert run("validate --input @good --tables @out --batch-id 1") == 0
    assert run("validate --input @bad --tables @out --batch-id 2") == EXIT_DATA_ERROR
    assert run("compact --table @out/validated --cluster-by party_key") == 0
    assert run("superseded --table @out/validated") == 0
    assert (
        run(
            "superseded --table @out/validated --grace-hours 0 --checkpoints @unstarted"
        )
        == 0
    )
    assert run("superseded --table @out/validated --grace-hours 0") == 0
    assert capsys.readouterr().out == f"{folder}/out/validated/load=1\n"
    assert read_party_keys(folder / "out/validated") == ["a", "b"]


def test_route(run, spark, folder):
    changes(spark, change("a"), change("b", name=None)).write.parquet(
        str(folder / "in")
    )
    rule = ("named", "name", "not_null", None, None, None, Decimal(1), "quarantine")
    create_dataframe(spark, [rule], SCHEMAS["quality_rules"]).write.parquet(
        str(folder / "rules")
    )
    assert run("route --input @in --rules @rules --tables @out --load-id first") == 0
    assert (
        read_party_keys(folder / "out/kept"),
        read_party_keys(folder / "out/quarantine"),
    ) == (["a"], ["b"])


def test_ingest(run, spark, folder):
    make_feed_df(spark, make_feed_row(1, "a"), make_feed_row(2, None)).write.parquet(
        str(folder / "in")
    )
    assert run("ingest --input @in --tables @out") == EXIT_DATA_ERROR
    assert read_party_keys(folder / "out" / LAYERS.gold) == ["a"]


def test_curate(run, spark):
    source = f"log_{uuid4().hex}"
    target = f"curated_{uuid4().hex}"
    changes(spark, change("a", 1), change("a", 2)).write.saveAsTable(source)
    assert (
        run(f"--input-gib 60 curate --input-table {source} --output-table {target}")
        == 0
    )
    assert to_multiset(spark.table(target)) == to_multiset([change("a", 2)])


def test_stream_gate_and_upsert(run, spark, folder):
    changes(spark, change("a", 1), change("a", 2)).write.parquet(str(folder / "in"))
    assert (
        run("stream-gate --input @in --tables @out --checkpoint @g --environment x")
        == EXIT_DATA_ERROR
    )
    assert run("stream-upsert --input @in --tables @out --checkpoint @u") == 0
    assert to_multiset(
        party.curated_table(folder / "out/curated").read()
    ) == to_multiset([change("a", 2)])


def test_rows_released_from_quarantine_reach_gold_and_reports(run, spark, folder):
    changes(spark, change("a"), change("b", country="NO")).write.parquet(
        str(folder / "in")
    )
    create_dataframe(spark, [("US",), ("NO",)], "country string").write.parquet(
        str(folder / "countries")
    )
    stream_command = "stream-layers --input @in --tables @out --checkpoint @checkpoint"
    assert run(stream_command) == 0
    assert run("recheck --tables @out --countries @countries") == 0
    assert run(stream_command) == 0
    assert run("reports --tables @out --output @reports") == 0
    counts_df = read_dataset(spark, str(folder / "reports/layer_counts")).orderBy(
        "layer_order"
    )
    assert [row.record_count for row in counts_df.collect()] == [2, 2, 2, 0, 2]


def test_stream_messages(run, spark, folder):
    timestamps = dict.fromkeys(
        ["source_updated_at", "ingested_at"], "2024-03-01T10:00:00Z"
    )
    payload = json.dumps(
        {"party_key": "a", "name": "Ada", "dob": "1990-01-01", **timestamps}
    )
    create_dataframe(spark, [(0, 0, at(0), payload)], MESSAGE_SCHEMA).write.parquet(
        str(folder / "in")
    )
    assert (
        run("stream-messages --input @in --tables @out --checkpoint @checkpoint") == 0
    )
    assert read_party_keys(folder / "out/curated") == ["a"]


def test_query(run, sample_dir, capsys):
    assert run(f"query hard_rule_counts --data-dir {sample_dir}") == 0
    assert "ingested_before_source" in capsys.readouterr().out
