"""Tests that joins and running totals stay exact and distributed when a hot key holds a third of the rows."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cargoloom.operators.skew import (
    BROADCAST_LIMIT,
    Lookup,
    is_hot_key,
    running_total,
    repartition_if_needed,
)
from tests.compare import physical_plan, values

NUM_ROWS = 30_000


@pytest.fixture
def facts(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id != 1 THEN id END AS key"
    )


@pytest.fixture
def labels(spark):
    return spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "string(-id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_aware_lookup_matches_plain_join(facts, labels, join_strategy, how):
    joined_df = Lookup(labels, ["key"]).join(facts, spread_by=["id"], how=how)
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == (
        join_strategy == "broadcast"
    )
    assert values(joined_df) == values(facts.join(labels, "key", how))


def test_hot_key_is_split_across_partitions_above_broadcast_limit(
    facts, labels, setting
):
    setting(BROADCAST_LIMIT, 100_000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = (
        Lookup(labels, ["key"])
        .join(facts, spread_by=["id"])
        .withColumn("task", F.spark_partition_id())
    )
    hot_key_counts = Counter(
        partition_id
        for key, partition_id in values(joined_df, "key", "task")
        if key == 0
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


def test_hot_key_is_detected_with_bounded_candidate_set(facts):
    candidates = set(
        values(facts.filter(is_hot_key(facts, ["key"], share=0.01)), "key")
    )
    assert 0 in candidates and len(candidates) <= 100


def test_running_totals_accumulate_across_partitions(facts, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = facts.selectExpr("least(id % 3, 1) AS key", "id", "id % 7 - 3 AS amount")
    expected = []
    for key in (0, 1):
        ids = [row_id for row_id in range(NUM_ROWS) if min(row_id % 3, 1) == key]
        running_sums = list(accumulate(row_id % 7 - 3 for row_id in ids))
        expected += [
            (key, row_id, running_sum, running_sums[-1])
            for row_id, running_sum in zip(ids, running_sums)
        ]
    assert (
        values(
            running_total(df, ["key"], ["id"], "amount"),
            "key",
            "id",
            "running",
            "total",
        )
        == expected
    )


def test_skips_repartition_when_parallelism_is_sufficient(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_needed(df, by=["id"]) is df
