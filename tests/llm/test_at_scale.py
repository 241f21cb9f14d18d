"""Tests for large corpora: lookups too large to broadcast, data skew and lost shuffle output."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import explode, lit, sequence

from changeweir.llm.html_extraction import HtmlExtractor
from changeweir.llm.quality_rules import QualityRules
from changeweir.llm.simhash import drop_near_duplicates, near_duplicate_groups
from changeweir.operators import lookup
from changeweir.sources.datasets import read_dataset
from changeweir.sources.scratch import stash
from tests.support import to_multiset, get_query_plan, settings
from tests.test_hot_keys import get_largest_partition_share
from tests.test_lost_executors import (
    MANY_TASKS_CONF,
    get_jvm_spark_context,
    drop_every_other_map_output,
)

OPERATORS = {
    "groups": ("documents", near_duplicate_groups),
    "deduplication": ("documents", drop_near_duplicates),
    "quality": ("documents", QualityRules().keep),
    "extraction": ("pages", HtmlExtractor().extract),
}


@pytest.mark.parametrize("table, operator", OPERATORS.values(), ids=OPERATORS)
def test_balances_skewed_duplicates_and_recovers_from_lost_shuffle_output(
    spark, sample_dir, monkeypatch, table, operator
):
    sample_df = read_dataset(spark, sample_dir, table)
    new_ids = explode(sequence(lit(-1), lit(-sample_df.count() // 2)))
    duplicates_df = sample_df.limit(1).withColumn(sample_df.columns[0], new_ids)
    skewed_df = stash(sample_df.union(duplicates_df).repartition(8), "skewed")
    expected = to_multiset(operator(skewed_df))

    monkeypatch.setattr(lookup, "fits_broadcast", lambda *_: False)
    with settings(spark, MANY_TASKS_CONF):
        result = operator(skewed_df)
        first_shuffle_id = get_jvm_spark_context(spark).newShuffleId()
        assert "Broadcast" not in get_query_plan(result)
        assert to_multiset(result) == expected
        assert drop_every_other_map_output(spark, first_shuffle_id) > 0
        assert to_multiset(result) == expected
        assert get_largest_partition_share(result) < 0.25
