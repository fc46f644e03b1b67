"""Named views and temporary tables for dashboards and ad-hoc SQL."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablecraft.files import Location
from tablecraft.scratch import write_scratch_table


def replace_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def quote_string_literal(text: str) -> str:
    """Quote ``text`` as a SQL literal, escaping quotes, backslashes and ``${variables}``."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def parquet_relation(spark: SparkSession, path: str) -> str:
    """Return a SQL identifier for querying the Parquet files at ``path`` from any session."""
    return "parquet.`" + Location(spark, path).uri.replace("`", "``") + "`"


def replace_base_table(name: str, df: DataFrame, path: str) -> None:
    """Write ``df`` to a new path and point the catalog table at it, retaining the old files."""
    spark = df.sparkSession
    df.write.parquet(path)
    location = quote_string_literal(Location(spark, path).uri)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {location}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


def replace_temp_table(name: str, schema: StructType, df: DataFrame) -> DataFrame:
    """Create or replace a session-scoped table that holds ``df`` cast to ``schema``.

    Columns are matched by position, as in ``INSERT``. Values that cannot be cast become null.
    """
    typed_df = df.toDF(*schema.names).withColumns(
        {field.name: col(field.name).try_cast(field.dataType) for field in schema}
    )
    return replace_view(name, write_scratch_table(typed_df, name))
