import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, md5, repeat, when

from tablecraft.operators.joins import broadcast_if_small, lookup_join, salted_join
from tests.support import (
    LARGE_SCALE_CONF,
    BROADCAST_THRESHOLD_KEY,
    assert_same_rows,
    executed_plan,
    largest_partition_share,
    settings,
)


@pytest.mark.parametrize(
    ("limit", "broadcasts"),
    [("1MB", True), ("60000b", True), ("40k", False), ("-1", False)],
)
def test_broadcast_if_small_respects_session_threshold(spark, limit, broadcasts):
    lookup_df = spark.range(50).withColumn("text", repeat(lit("x"), 1000))
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        plan = executed_plan(spark.range(100).join(broadcast_if_small(lookup_df), "id"))
    assert ("Broadcast" in plan) == broadcasts


def test_lookup_matches_null_keys(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, value int")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]), [(None, 1), ("", None), ("a", 2)]
    )


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the keys are null and the rest are unique."""
    key = when(col("id") % 3 > 0, col("id"))
    text = md5(col("id").cast("string"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), text.alias("text")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_applies_when_joining_input_to_its_aggregate(spark, rows, how):
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in executed_plan(
            lookup_join(rows, rows.groupBy("key").count(), ["key"], how)
        )


def test_skew_join_applies_before_aggregation_on_join_key(spark, rows):
    joined = lookup_join(rows, rows.select("key").distinct(), ["key"], "inner")
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in executed_plan(joined.groupBy("key").agg(F.max("text")))


@pytest.mark.parametrize(("hot_left", "hot_right"), [(200, 40), (1, 400), (400, 1)])
def test_salted_join_matches_plain_join_and_limits_partition_skew(
    spark, hot_left, hot_right
):
    left, right = (
        spark.range(1 - n_hot_rows, 5).select(
            col("id").alias(name), greatest("id", lit(0)).alias("key")
        )
        for name, n_hot_rows in {"left": hot_left, "right": hot_right}.items()
    )
    joined = salted_join(left, right, ["key"], tile_rows=4)
    assert_same_rows(joined, left.join(right, "key"))
    assert largest_partition_share(joined) < 0.35
