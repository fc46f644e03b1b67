"""Data profiling: table shape, column types and missing values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from tablecraft.functions.numbers import nan_to_null, safe_divide


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null or NaN fraction, in one pass."""
    n_rows = count("*")
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
            n_rows.alias("n_rows"),
            (
                n_rows
                - count(nan_to_null(name) if dtype in ("float", "double") else name)
            ).alias("n_missing"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
        .withColumn("fraction_missing", safe_divide("n_missing", "n_rows"))
    )
