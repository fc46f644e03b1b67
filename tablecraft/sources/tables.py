"""Input tables with declared schemas."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tablecraft.functions.dates import parse_date
from tablecraft.functions.numbers import parse_whole
from tablecraft.sources.csv_files import read_csv

FORMATS = ("parquet", "csv", "table")


class MissingColumnError(ValueError):
    """Raised when an input is missing a column of its declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def snake_case(name: str) -> str:
    """Convert to snake case: ``Order ID``, ``OrderID`` and ``order_id `` become ``order_id``."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", name)
    return "_".join(re.findall(r"[^\W_]+", words)).lower()


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise if a declared column is missing; Spark's readers would silently fill it with nulls."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise MissingColumnError(f"missing columns {missing}; found {df.columns}")


def conform(
    df: DataFrame,
    schema: StructType,
    optional: Sequence[str] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Return the schema's columns cast to their declared types, followed by any extra columns.

    Only ``optional`` columns may be missing. Values that cannot be cast become null.
    Date strings are parsed with ``date_format``, which defaults to ISO format.
    """
    df = df.toDF(*map(snake_case, df.columns))
    df = df.withColumns(
        {name: lit(None) for name in optional if name not in df.columns}
    )
    source_types = {field.name: field.dataType for field in df.schema}
    require_columns(df, schema)
    casts = {
        field.name: _cast_column(
            field.name, source_types[field.name], field.dataType, date_format
        )
        for field in schema
        if source_types[field.name] != field.dataType
    }
    extra_columns = [name for name in source_types if name not in schema.names]
    return df.withColumns(casts).select(*schema.names, *extra_columns)


def _cast_column(
    name: str, source_type: DataType, target_type: DataType, date_format: str | None
) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        return parse_date(name, date_format)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return parse_whole(name).try_cast(target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, StringType):
        # Cast via decimal, since a direct cast puts large doubles in scientific notation ("1.0E7").
        decimal_string = col(name).try_cast("decimal(38,10)").cast("string")
        return regexp_replace(decimal_string, r"\.?0+$", "")
    return col(name).try_cast(target_type)


@dataclass(frozen=True)
class Source:
    """An input table: its default name in a data folder, its schema and its optional columns.

    Set ``multiline`` if values may contain line breaks, which makes the CSV files non-splittable.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    multiline: bool = False

    def read(
        self,
        spark: SparkSession,
        location: str,
        source_format: str = "parquet",
        date_format: str | None = None,
    ) -> DataFrame:
        """Read a Parquet path, CSV path or catalog table and conform it to the schema."""
        if source_format == "parquet":
            raw_df = spark.read.parquet(location)
        elif source_format == "csv":
            raw_df = read_csv(spark, location, multiline=self.multiline)
        elif source_format == "table":
            raw_df = spark.table(location)
        else:
            raise ValueError(
                f"unknown format {source_format!r}; expected one of {FORMATS}"
            )
        return conform(raw_df, self.schema, self.optional, date_format)

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder."""
        return self.read(spark, self.path_in(data_dir))
