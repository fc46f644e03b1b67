"""Ordinal encoding for string columns, with dictionaries that may be as large as the table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from tablecraft.operators.aggregates import text_columns
from tablecraft.operators.joins import fits_broadcast, estimate_row_bytes
from tablecraft.operators.ordering import with_positions
from tablecraft.scratch import checkpoint, write_scratch_table

NULL_CODE = -1
_INT_MAX = 2**31 - 1


def build_category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each ``column_name`` and ``value`` to a ``code``, its zero-based rank in that column."""
    # Materialize the values because ranking reads them twice, first to compute the range bounds.
    values = write_scratch_table(_unpivot_values(df, columns).distinct(), "values")
    column_name = get(lit(list(columns)), "column_no").alias("column_name")
    return with_positions(values, ["value"], by=["column_no"]).select(
        column_name, "value", col("rows_before").alias("code")
    )


def _unpivot_values(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot to non-null ``value`` rows keyed by ``column_no``, cheaper to shuffle than a name."""
    return df.select(
        *id_cols, posexplode(array(*columns)).alias("column_no", "value")
    ).dropna()


def encode_categories(df: DataFrame) -> DataFrame:
    """Encode every string column as integers in code point order, with -1 for null.

    Dictionaries are added to a single broadcast, smallest first, for as long as they fit. The
    remaining columns share one shuffle join. Codes are ``int`` unless a column's cardinality
    requires ``bigint``. ``df`` is read twice.
    """
    columns = text_columns(df)
    if not columns:
        return df
    dictionary = write_scratch_table(
        build_category_dictionary(df, columns), "categories"
    )
    entry_bytes = estimate_row_bytes(dictionary.drop("column_name"))
    stats = dictionary.groupBy("column_name").agg(F.sum(entry_bytes), F.max("code"))
    sizes = dict.fromkeys(columns, (0, 0)) | {
        row[0]: row[1:] for row in stats.collect()
    }

    cols_by_size = sorted(columns, key=sizes.get)
    cumulative_bytes = accumulate(sizes[column][0] for column in cols_by_size)
    broadcast_cols = cols_by_size[
        : sum(fits_broadcast(df.sparkSession, total) for total in cumulative_bytes)
    ]
    encoded = (
        _encode_by_broadcast(df, broadcast_cols, dictionary) if broadcast_cols else df
    )
    if shuffle_cols := [column for column in columns if column not in broadcast_cols]:
        encoded = _encode_by_unpivot(encoded, shuffle_cols, dictionary)

    def fill_and_cast_code(column: str) -> Column:
        dtype = "int" if sizes[column][1] <= _INT_MAX else "bigint"
        return coalesce(column, lit(NULL_CODE)).cast(dtype).alias(column)

    return encoded.select(
        [
            fill_and_cast_code(column) if column in sizes else column
            for column in df.columns
        ]
    )


def _encode_by_broadcast(
    df: DataFrame, columns: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Encode columns using one broadcast lookup table, with keys prefixed by column index."""

    def build_join_key(index: Column, value_col: str) -> Column:
        return concat(index.cast("string"), lit(":"), value_col)

    column_index = array_position(lit(list(columns)), col("column_name"))
    entries = dictionary.filter(col("column_name").isin(*columns))
    codes = broadcast(
        entries.select(build_join_key(column_index, "value"), "code").toDF(
            "_key", "_code"
        )
    )
    for index, column in enumerate(columns, start=1):
        joined = df.join(
            codes, build_join_key(lit(index), column) == col("_key"), "left"
        )
        df = joined.drop(column, "_key").withColumnRenamed("_code", column)
    return df


def _encode_by_unpivot(
    df: DataFrame, columns: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Encode any number of columns with one unpivot, one dictionary join and one aggregation."""
    # Checkpoint the generated row IDs so that both sides of the final join see the same values.
    indexed = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
    column_index = (array_position(lit(list(columns)), col("column_name")) - 1).cast(
        "int"
    )
    entries = dictionary.filter(col("column_name").isin(*columns)).select(
        column_index.alias("column_no"), "value", "code"
    )
    encoded = _unpivot_values(indexed, columns, "_row").join(
        entries.hint("merge"), ["column_no", "value"]
    )
    pivot_exprs = (
        F.max(when(col("column_no") == index, col("code"))).alias(column)
        for index, column in enumerate(columns)
    )
    codes = encoded.groupBy("_row").agg(*pivot_exprs)
    return indexed.drop(*columns).join(codes.hint("merge"), "_row", "left")
