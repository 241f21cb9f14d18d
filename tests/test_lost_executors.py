"""Results stay correct when shuffle outputs and cached blocks are lost, as on executor failure."""

from __future__ import annotations

import pytest
from changeweir.queries import discover_queries
from tests.support import assert_matches_sql, settings, get_reference_sql

MANY_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_jvm_spark_context(spark):
    """Return the JVM SparkContext, used to drop executor data since local mode has no executor to kill."""
    return spark.sparkContext._jsc.sc()


def drop_every_other_map_output(spark, first_shuffle_id: int) -> int:
    jvm_context = get_jvm_spark_context(spark)
    tracker = jvm_context.env().mapOutputTracker()
    block_manager = jvm_context.env().blockManager()
    # Spark may clean up a finished shuffle at any moment, so each is looked up only once.
    status_options = map(
        tracker.shuffleStatuses().get,
        range(first_shuffle_id, jvm_context.newShuffleId()),
    )
    shuffles = [option.get() for option in status_options if option.isDefined()]
    map_outputs = [
        (s, map_index)
        for s in shuffles
        for map_index in range(0, s.numAvailableMapOutputs(), 2)
    ]
    for shuffle, map_index in map_outputs:
        shuffle.removeMapOutput(map_index, block_manager.blockManagerId())
    tracker.incrementEpoch()
    return sum(shuffle.findMissingPartitions().size() for shuffle in shuffles)


def drop_cached_blocks(spark) -> int:
    block_manager = get_jvm_spark_context(spark).env().blockManager()
    block_ids = [
        spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, partition)
        for rdd_id, rdd in spark.sparkContext._jsc.getPersistentRDDs().items()
        for partition in range(rdd.getNumPartitions())
    ]
    cached_block_ids = [
        block_id
        for block_id in block_ids
        if block_manager.getStatus(block_id).isDefined()
    ]
    for block_id in cached_block_ids:
        block_manager.removeBlock(block_id, True)
    return sum(
        block_manager.getStatus(block_id).isEmpty() for block_id in cached_block_ids
    )


@pytest.mark.parametrize(
    "name",
    [
        "latest_per_party_skewed",
        "deltas_against_curated",
        "duplicate_key_detail",
        "late_arrivals_daily",
        "file_key_overlap",
    ],
)
def test_salted_and_range_partitioned_queries_are_correct_after_partial_recomputation(
    spark, sample_dir, name
):
    first_shuffle_id = get_jvm_spark_context(spark).newShuffleId()
    with settings(spark, MANY_TASKS_CONF):
        result_df = discover_queries()[name](spark, sample_dir)
        result_df.collect()
        assert drop_every_other_map_output(spark, first_shuffle_id) > 0
        assert_matches_sql(result_df, sample_dir, get_reference_sql(name))
