"""Test categorical encoding with dictionaries that are too large to broadcast."""

from pyspark.sql.functions import col

from tablecraft.operators.categories import build_category_dictionary, encode_categories
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    measure_shuffle_rows,
    settings,
)


def test_dictionary_build_reads_shuffle_output_once(spark):
    df = spark.range(5000).select(col("id").cast("string").alias("text"))
    rows_written, rows_read = measure_shuffle_rows(
        spark, lambda: build_category_dictionary(df, ["text"]).collect()
    )
    assert 0 < rows_read == rows_written


def test_encoding_handles_nulls_empty_strings_and_duplicates(spark):
    rows = [
        ("b", 1, "", None),
        ("b", 1, "", None),
        ("", 2, "b", None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "x string, n int, y string, z string")
    expected = [(1, 1, 0, -1), (1, 1, 0, -1), (0, 2, 1, -1), (-1, None, -1, -1)]
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(encode_categories(df), expected)
        assert_same_rows(encode_categories(df.limit(0)), [])
