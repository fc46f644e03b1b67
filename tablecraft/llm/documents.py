"""Shared helpers for text operators: whitespace normalization, key filtering and deduplication."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, trim

from tablecraft.functions.columns import ColumnOrName
from tablecraft.operators.joins import broadcast_if_small
from tablecraft.scratch import checkpoint


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse ASCII whitespace to single spaces and trim, treating null as an empty string."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return trim(regexp_replace(coalesce(text, lit("")), whitespace_pattern, " "))


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}_{suffix}") not in existing
    )


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, listed: bool = True
) -> DataFrame:
    """Null-safe semi join on a materialized one-column table; anti join if ``listed`` is false."""
    key_alias = unique_column_name(df, "key")
    lookup_df = broadcast_if_small(keys_df).toDF(key_alias)
    return df.join(
        lookup_df,
        key.eqNullSafe(col(key_alias)),
        "left_semi" if listed else "left_anti",
    )


def deduplicate_documents(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Keep one arbitrary row per ID and text, shuffling only the rows with a duplicate ID."""
    counts_df = df.groupBy(col(id_column).alias("id")).count()
    duplicate_ids_df = checkpoint(counts_df.filter(col("count") > 1).select("id"))
    if duplicate_ids_df.isEmpty():
        return df
    deduped_df = filter_by_keys(df, col(id_column), duplicate_ids_df).dropDuplicates(
        [id_column, text_column]
    )
    return filter_by_keys(df, col(id_column), duplicate_ids_df, listed=False).union(
        deduped_df
    )
