"""Cross-row data cleaning: group-based null imputation and deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, min_by, struct

from tablecraft.functions.columns import ColumnOrName
from tablecraft.functions.nulls import all_present
from tablecraft.operators.joins import lookup_join
from tablecraft.operators.ordering import with_positions


def fill_nulls_from_group(
    df: DataFrame, key: str, column: str, lookup_df: DataFrame | None = None
) -> DataFrame:
    """Fill nulls in ``column`` with the minimum value among rows with the same key.

    Values come from ``lookup_df`` if given, otherwise from ``df``. Rows with a null key are not
    filled. Only rows with a null value are joined; the others are never shuffled.
    """
    fill_values = (
        (df if lookup_df is None else lookup_df)
        .filter(all_present(key, column))
        .groupBy(key)
        .agg(F.min(column).alias(column))
    )
    filled = lookup_join(
        df.filter(isnull(column)).drop(column), fill_values.hint("merge"), [key]
    )
    return df.filter(isnotnull(column)).unionByName(filled)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the row with the lowest ``order_by``."""
    return _deduplicate_by_key(df, keys, lambda row: min_by(row, order_by))


def keep_last(df: DataFrame, keys: Sequence[str], order_by: ColumnOrName) -> DataFrame:
    """Deduplicate on ``keys`` (null-safe), keeping the row with the highest ``order_by``."""
    return _deduplicate_by_key(df, keys, lambda row: max_by(row, order_by))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Deduplicate with an aggregate, which unlike a window reduces hot keys before the shuffle."""
    # Grouping normalizes -0.0 to 0.0, so floating-point keys are also taken from the selected row.
    struct_cols = [
        name
        for name, dtype in df.dtypes
        if name not in keys or dtype in ("float", "double")
    ]
    deduplicated = df.groupBy(*keys).agg(agg_func(struct(*struct_cols)).alias("_row"))
    return deduplicated.select(
        [f"_row.{name}" if name in struct_cols else name for name in df.columns]
    )


def find_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's row count as ``n_with_key``."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("n_with_key"))
    return lookup_join(df, key_counts.filter(col("n_with_key") > 1), keys, "inner")


def surplus_copies(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the rows ``keep_first`` drops, with ``kept_id`` and a ``copy_no`` starting at 2."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(row_id).alias("kept_id"), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .drop("_rows")
    )
    duplicates = lookup_join(df, duplicate_keys, keys, "inner").filter(
        col(row_id) != col("kept_id")
    )
    return with_positions(duplicates, [row_id], by=["kept_id"]).select(
        *df.columns, "kept_id", (col("rows_before") + 2).alias("copy_no")
    )


def with_copy_number(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Add ``copy_no``, the one-based row number within each key group, ordered by ``row_id``."""
    duplicates = surplus_copies(df.select(row_id, *keys), keys, row_id).select(
        row_id, "copy_no"
    )
    return df.join(duplicates, row_id, "left").fillna({"copy_no": 1})
