"""Tests for lookup join results with and without broadcasting, and for skew handling."""

import pytest
from pyspark.sql import functions as F

from plumbline.operators.joins import BROADCAST_CONFIG_KEY, lookup_join
from plumbline.runtime import settings
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(table, how):
    df = table("key bigint, x int", *[(1, 0)] * 50, (2, 1), (3, 2), (None, 3))
    lookup_df = table(
        "key int, y string", (1, "a"), (2, "b"), (2, "c"), (None, "d"), (9, "e")
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("either_size")
def test_null_safe_join_matches_null_keys(table):
    df = table("a int, b int", (None, 1), (1, None))
    lookup_df = table("a int, b int, y string", (None, 1, "found"))
    joined_df = lookup_join(df, lookup_df, ["a", "b"], "left", nulls_match=True)
    assert_rows_equal(joined_df, [(None, 1, "found"), (1, None, None)])


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark):
    df = spark.range(0, 6400, numPartitions=32).selectExpr(
        "IF(id % 4 = 0, id, 1) AS key"
    )
    joined_df = lookup_join(
        df, spark.range(6400).selectExpr("id AS key", "id AS y"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 3


@pytest.mark.usefixtures("as_if_large")
def test_lookup_is_broadcast_only_below_size_threshold(spark, table):
    df = table("key int", (1,))
    with settings(spark, {BROADCAST_CONFIG_KEY: "1000"}):
        for text, expect_broadcast in (("short", True), ("long" * 1000, False)):
            joined_df = lookup_join(
                df, table("key int, text string", (1, text)), ["key"]
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == expect_broadcast
