from pyspark.sql.functions import col, when

from tablecraft.operators.aggregates import select_complete_rows, sum_numeric_by
from tablecraft.operators.cleaning import (
    fill_nulls_from_group,
    keep_first,
    keep_last,
    surplus_copies,
)
from tablecraft.operators.profiling import null_profile
from tests.support import assert_same_rows, executed_plan, collect_rows


def test_nulls_are_filled_with_group_minimum(spark):
    rows = [
        ("a", "Z"),
        ("a", "B"),
        ("a", None),
        ("b", None),
        (None, "X"),
        (None, None),
        ("c", ""),
        ("c", None),
    ]
    filled = fill_nulls_from_group(
        spark.createDataFrame(rows, "key string, value string"), "key", "value"
    )
    expected = [*rows[:2], ("a", "B"), *rows[3:7], ("c", "")]
    assert_same_rows(filled, expected)
    assert_same_rows(fill_nulls_from_group(filled, "key", "value"), expected)


def test_deduplication_keeps_one_intact_row_per_key(spark):
    rows = [(None, 2, "x"), (None, 1, None), (-0.0, 3, "y"), (0.0, 4, "z")]
    df = spark.createDataFrame(rows, "key double, id int, note string")
    assert repr(collect_rows(keep_first(df, ["key"], "id").orderBy("id"))) == repr(
        rows[1:3]
    )
    assert_same_rows(keep_last(df, ["key"], "id"), [rows[0], rows[3]])


def test_duplicates_of_hot_key_are_numbered_consecutively(spark):
    df = spark.range(9000).select("id", when(col("id") % 3 > 0, col("id")).alias("key"))
    expected = [(3 * i, None, 0, i + 1) for i in range(1, 3000)]
    assert_same_rows(surplus_copies(df, ["key"], "id"), expected)


def test_numeric_sums_skip_string_columns_and_null_keys(spark):
    rows = [
        ("b", 1, None, "x"),
        ("b", 2, None, "y"),
        ("a", None, 0.5, "z"),
        (None, 9, 9.0, "w"),
    ]
    df = spark.createDataFrame(rows, "key string, whole int, part double, note string")
    assert collect_rows(sum_numeric_by(df, "key", "n")) == [
        ("a", 1, 0, 0.5),
        ("b", 2, 3, 0.0),
    ]


def test_select_complete_rows_evaluates_expressions_once(spark):
    parsed = spark.range(4).withColumn(
        "x", when(col("id").cast("string").rlike("[13]"), 1)
    )
    complete = select_complete_rows(parsed, ["x"], ["id"])
    assert_same_rows(complete, [(1, 1), (1, 3)])
    assert executed_plan(complete).count("RLIKE") == 1


def test_null_profile_counts_nan_but_not_empty_string_as_missing(spark):
    df = spark.createDataFrame(
        [("", float("nan")), (None, None)], "text string, x double"
    )
    assert collect_rows(null_profile(df)) == [
        ("text", 1, "string", 2, 1, 0.5),
        ("x", 2, "double", 2, 2, 1.0),
    ]
    assert collect_rows(null_profile(df.limit(0)))[0] == (
        "text",
        1,
        "string",
        0,
        0,
        None,
    )
