"""Route rows to the valid or quarantine table, and release quarantined rows when rules change."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from changeweir.changes import ChangeSpec
from changeweir.frames import run_concurrently
from changeweir.operators.expectations import ExpectationSuite
from changeweir.operators.quarantine import (
    REASONS,
    quarantined_rows,
    recheck,
    with_dq_reasons,
)
from changeweir.operators.rule_table import (
    KEEP,
    STATUS_SCHEMA,
    RuleSet,
    build_status_rows,
    with_routes,
)
from changeweir.operators.rules import Action, Rule, violates_any_rule
from changeweir.operators.states import latest_valid_state
from changeweir.sources.paths import SharedPath, StagingPath
from changeweir.sources.tables import FolderTable

_RELEASE_ID_COLUMN = "dq_release_id"


def build_gold(
    changes_df: DataFrame,
    spec: ChangeSpec,
    rules: Sequence[Rule],
    checked_at: Column,
    folder: SharedPath,
) -> dict[str, FolderTable]:
    """Rebuild two tables in ``folder`` from the full change log, and return them by name.

    ``gold`` has the latest valid row per key and ``quarantine`` has every invalid row. Validation
    runs before deduplication, so a newer invalid row never masks an older valid one.
    """
    output_dfs = {
        "gold": latest_valid_state(changes_df, spec, ~violates_any_rule(rules)),
        "quarantine": quarantined_rows(with_dq_reasons(changes_df, rules, checked_at)),
    }
    tables = {
        name: FolderTable(folder / name, df.schema) for name, df in output_dfs.items()
    }
    run_concurrently(
        folder.spark, lambda name: tables[name].replace(output_dfs[name]), output_dfs
    )
    return tables


def route_load(
    df: DataFrame,
    rule_set: RuleSet,
    folder: SharedPath,
    load_id: str,
    store_dropped: bool = False,
) -> dict[str, FolderTable]:
    """Route one load to tables in ``folder`` with a single scan, and return the tables by name.

    Rows are appended to ``kept`` or ``quarantine`` by route; ``dropped`` is written only with
    ``store_dropped``. ``violations`` holds the per-rule counts over all input rows.
    """
    observed_df, get_validation_result = ExpectationSuite(rule_set.rules).observe(df)
    routed_df = with_routes(observed_df, rule_set.rules)
    routes = {"kept": KEEP, "quarantine": Action.QUARANTINE.value}
    if store_dropped:
        routes["dropped"] = Action.DROP.value
    tables = {name: FolderTable(folder / name, routed_df.schema) for name in routes}
    violations_table = FolderTable(
        folder / "violations", f"{STATUS_SCHEMA}, load_id string"
    )
    with StagingPath(folder) as staging_path:
        output_df = routed_df.filter(col("route").isin(*routes.values()))
        output_df.withColumn("_route", col("route")).write.partitionBy(
            "_route"
        ).parquet(str(staging_path))
        violations_table.append_rows(
            [
                (*row, load_id)
                for row in build_status_rows(get_validation_result(), rule_set)
            ],
            load_id,
        )
        for name, route in routes.items():
            staging_path.make_folder(f"_route={route}")
            tables[name].publish_loads(staging_path, {load_id: f"_route={route}"})
    return {**tables, "violations": violations_table}


def release_from_quarantine(
    quarantine: FolderTable,
    valid_table: FolderTable,
    rules: Sequence[Rule],
    allowed_value_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Move rows that now pass ``rules`` to ``valid_table``; return ``recheck`` results for all rows.

    The other rows stay quarantined with their remaining reasons. Two tables cannot be updated
    atomically, so rows are first marked with a release id in the quarantine table and then moved.
    Each run finishes moving any rows left marked, so no row is lost or released twice.
    """
    base_fields = [
        column for column in quarantine.schema if column.name != _RELEASE_ID_COLUMN
    ]
    marked_table = quarantine.with_schema(
        StructType(base_fields).add(_RELEASE_ID_COLUMN, "string")
    )
    _move_marked_rows(marked_table, valid_table)
    snapshot = marked_table.snapshot()
    rechecked_df = recheck(
        marked_table.read(snapshot).drop(_RELEASE_ID_COLUMN), rules, allowed_value_dfs
    )
    release_columns = {
        _RELEASE_ID_COLUMN: when(col("released"), f"release-{uuid4().hex}"),
        REASONS: when(col("released"), col(REASONS)).otherwise(
            col("remaining_reasons")
        ),
    }
    marked_table.replace(rechecked_df.withColumns(release_columns), snapshot)
    _move_marked_rows(marked_table, valid_table)
    return rechecked_df


def _move_marked_rows(quarantine: FolderTable, valid_table: FolderTable) -> None:
    """Move rows that have a release id from ``quarantine`` to ``valid_table``.

    The release id is also used as the load id, which makes the append idempotent.
    """
    snapshot = quarantine.snapshot()
    df = quarantine.read(snapshot)
    release_id = col(_RELEASE_ID_COLUMN)
    if not df.filter(release_id.isNotNull()).isEmpty():
        valid_table.append_each(df.filter(release_id.isNotNull()), release_id)
        remaining_df = df.filter(release_id.isNull()).drop(_RELEASE_ID_COLUMN)
        quarantine.with_schema(remaining_df.schema).replace(remaining_df, snapshot)
