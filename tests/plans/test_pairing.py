"""Test that the panel join detects skewed keys cheaply and loses no rows when salting them."""

import datetime as dt

from pyspark.sql.functions import col, date_add, lit

from tablecraft.plans.epidemic.pairing import joined
from tablecraft.scratch import checkpoint
from tests.support import assert_same_rows, measure_shuffle_rows

MONDAY = dt.date(2021, 1, 4)


def test_skew_detection_adds_little_shuffle_overhead(spark):
    daily_df = spark.range(7000, numPartitions=2).select(
        (col("id") / 700).cast("int").cast("string").alias("location"),
        date_add(lit(MONDAY), (col("id") % 700).cast("int")).alias("date"),
    )
    daily_df = checkpoint(daily_df)
    joined_df = joined(daily_df.withColumn("population", lit(1.0)), daily_df)
    rows_written, rows_read = measure_shuffle_rows(spark, joined_df.collect)
    assert 14_000 <= rows_written == rows_read < 1.2 * 14_000


def test_salted_week_preserves_rows_and_totals_for_non_skewed_dates(spark):
    sunday, monday, tuesday, wednesday = (
        MONDAY + dt.timedelta(days) for days in range(-1, 3)
    )
    null_keys = [(None, monday), ("X", None), (None, None)]
    common_rows = [
        ("X", sunday),
        *[("X", monday)] * 800,
        ("X", wednesday),
        ("", monday),
        *null_keys,
    ]
    deaths_df = spark.createDataFrame(
        [*common_rows, ("X", tuesday)], "location string, date date"
    )
    doses_df = spark.createDataFrame([*common_rows, ("X", wednesday)], deaths_df.schema)
    joined_df = joined(
        checkpoint(deaths_df.withColumn("population", lit(1.0))),
        checkpoint(doses_df.withColumn("new_vaccinations", lit(1))),
        with_totals=True,
    )
    expected = [
        ("X", sunday, 1, 1),
        ("X", monday, 640_001, 640_000),
        ("X", wednesday, 640_003, 2),
        ("", monday, 1, 1),
    ]
    assert_same_rows(
        joined_df.groupBy("location", "date", "total_vaccinations").count(), expected
    )
