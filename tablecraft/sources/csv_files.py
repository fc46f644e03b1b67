"""Read and write CSV files with a common header, using a dialect that preserves arbitrary text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tablecraft.files import Location
from tablecraft.functions.csv_fields import NULL_TOKENS, extract_raw_fields
from tablecraft.functions.dates import parse_date
from tablecraft.functions.numbers import infer_narrowest_type

# RFC 4180: embedded quotes are doubled; backslashes and leading or trailing spaces are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size: a multiline CSV file is not splittable, so a single task reads all of it.
_ROWS_PER_FILE = 1_000_000

# Holds the raw text of a record whose field count does not match the header.
_CORRUPT_RECORD_COLUMN = "_uneven_record"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Read a CSV file or folder as string columns, converting null tokens to null.

    The job fails if headers differ between files or a record has more fields than the header; use
    ``csv_lines`` to merge such files and quarantine such records. Pass ``multiline=False`` if no
    field contains a line break, so that Spark can split large files.
    """
    check_no_hidden_files(spark, path)
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multiline,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    schema = reader.csv(path).schema
    raw_df = reader.schema(
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    ).csv(path)
    # Spark checks the field count only if no column is pruned, so the message references them all.
    parsed_record = concat_ws(" | ", *map(_quoted_col, schema.names))
    message = concat(
        lit("too many fields in "),
        _CORRUPT_RECORD_COLUMN,
        lit(" to read it as "),
        parsed_record,
    )
    has_extra_fields = array_size(extract_raw_fields(_CORRUPT_RECORD_COLUMN)) > len(
        schema
    )
    valid_df = raw_df.filter(
        when(has_extra_fields, raise_error(message)).otherwise(True)
    ).drop(_CORRUPT_RECORD_COLUMN)
    normalized_columns = [
        when(~column.isin(*NULL_TOKENS), column)
        for column in map(_quoted_col, valid_df.columns)
    ]
    return valid_df.select(normalized_columns).toDF(*valid_df.columns)


def check_no_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise if a folder has hidden CSV files (``_`` or ``.`` prefix), which Spark would skip."""
    if hidden_files := Location(spark, folder).find("[_.]*.[cC][sS][vV]{,.gz,.bz2}"):
        raise ValueError(
            f"Spark skips files whose names start with _ or a dot; rename {hidden_files}"
        )


def infer_types(
    text: DataFrame, dates: Sequence[str] = (), date_format: str | None = None
) -> DataFrame:
    """Cast string columns to types inferred from a full scan, for files with no declared schema.

    A column is cast to bigint or double if all its values fit that type. Columns listed in
    ``dates`` are parsed as dates.
    """
    inferred_types = text.agg(
        *(infer_narrowest_type(_quoted_col(name)) for name in text.columns)
    ).first()
    typed_columns = [
        (
            parse_date(_quoted_col(name), date_format)
            if name in dates
            else _quoted_col(name).try_cast(data_type)
        )
        for name, data_type in zip(text.columns, inferred_types, strict=True)
    ]
    return text.select(typed_columns).toDF(*text.columns)


def _quoted_col(header: str) -> Column:
    """Return the column named ``header``, quoted so that dots and backticks are literal."""
    return col("`" + header.replace("`", "``") + "`")
