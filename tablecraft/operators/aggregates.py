"""Grouped aggregations that exclude null keys and return 0 for empty sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from tablecraft.functions.nulls import all_present


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def total(column: str) -> Column:
    """Sum a column's non-null values, keeping its name; return 0 if there are none."""
    return zeroifnull(F.sum(column)).alias(column)


def safe_bigint_sum(column: str) -> Column:
    """Like ``total`` for bigints; partial sums may exceed 64 bits, and final overflow gives null."""
    return (
        zeroifnull(F.sum(col(column).cast("decimal(20,0)")))
        .try_cast("bigint")
        .alias(column)
    )


def select_complete_rows(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select the given columns, dropping rows that are missing a required value.

    Intended for columns parsed from text. Predicate pushdown would move a plain filter below the
    parsing and parse every row twice; a generator that emits zero or one row is not pushed down.
    """
    row = struct(*required, *optional)
    return df.select(inline(when(all_present(*required), array(row))))


def sum_numeric_by(df: DataFrame, key: str, count: str) -> DataFrame:
    """Count rows and sum every numeric column per non-null key, ordered by key."""
    totals = [total(column) for column in numeric_columns(df) if column != key]
    non_null_df = df.filter(isnotnull(key))
    return non_null_df.groupBy(key).agg(F.count("*").alias(count), *totals).orderBy(key)
