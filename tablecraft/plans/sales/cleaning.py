"""Parse raw order lines into typed columns and derive month, revenue, city, hour and minute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    hour,
    isnotnull,
    isnull,
    lit,
    minute,
    month,
    struct,
    trim,
    when,
)

from tablecraft.functions.dates import SHORT_TIMESTAMP_FORMAT, parse_timestamp
from tablecraft.functions.nulls import all_present, count_nulls
from tablecraft.functions.numbers import parse_decimal, parse_whole
from tablecraft.functions.text import empty_to_null, first_word, split_literal

# Maps source file headers to column names.
ORDER_HEADERS = {
    "Order ID": "order_id",
    "Product": "product",
    "Quantity Ordered": "quantity_ordered",
    "Price Each": "price_each",
    "Order Date": "order_date",
    "Purchase Address": "purchase_address",
}
ORDER_FIELDS = list(ORDER_HEADERS.values())

_TYPED_FIELDS = ["quantity_ordered", "price_each", "order_date"]

# The order_date prefix that identifies a header row.
_HEADER_PREFIX = "Or"


def is_blank() -> Column:
    """Return a predicate matching raw rows whose order fields are all null."""
    return isnull(coalesce(*ORDER_FIELDS))


def is_header() -> Column:
    """Return a predicate matching header rows repeated within the raw data."""
    return col("order_date").startswith(_HEADER_PREFIX).eqNullSafe(True)


def parse_lines(raw: DataFrame, date_format: str = SHORT_TIMESTAMP_FORMAT) -> DataFrame:
    """Parse the typed fields and derive the reporting columns. Malformed values become null.

    Header rows are dropped. Blank rows are kept: no report counts all-null rows, and filtering
    them would prevent column pruning in every report.
    """
    city = empty_to_null(trim(get("_address_pieces", 1)))
    state = empty_to_null(first_word(get("_address_pieces", 2)))
    return (
        raw.filter(~is_header())
        .withColumns(
            {
                "quantity_ordered": parse_whole("quantity_ordered"),
                "price_each": parse_decimal("price_each"),
                "order_date": parse_timestamp("order_date", date_format),
            }
        )
        .withColumn(
            "_address_pieces", split_literal("purchase_address", ",", max_cuts=3)
        )
        .withColumns(
            {
                "month": month("order_date"),
                "revenue": col("quantity_ordered") * col("price_each"),
                # Include the state to distinguish cities with the same name.
                "city": concat(city, lit(" "), state),
                "hour": hour("order_date"),
                "minute": minute("order_date"),
            }
        )
        .drop("_address_pieces")
    )


def clean(raw: DataFrame, date_format: str = SHORT_TIMESTAMP_FORMAT) -> DataFrame:
    """Parse order lines, dropping blank and header rows but not incomplete or duplicate ones."""
    return parse_lines(raw.filter(~is_blank()), date_format)


def clean_and_flag(
    raw: DataFrame, date_format: str = SHORT_TIMESTAMP_FORMAT
) -> DataFrame:
    """Run ``clean`` and add an ``unparsed`` flag for rows where a malformed value became null."""
    n_nulls = count_nulls(*_TYPED_FIELDS)
    lines = clean(raw.withColumn("_missing_before", n_nulls), date_format)
    return lines.withColumn("unparsed", n_nulls > col("_missing_before")).drop(
        "_missing_before"
    )


def find_unparsed_values(
    raw: DataFrame, date_format: str = SHORT_TIMESTAMP_FORMAT
) -> DataFrame:
    """Return one row per value that ``clean`` cannot parse, including addresses with no city."""
    field_map = {name: name for name in _TYPED_FIELDS} | {"purchase_address": "city"}
    lines = clean(raw.withColumn("_raw", struct(*field_map)), date_format)
    unparsed = [
        when(isnull(parsed_name), col("_raw")[raw_name]).alias(raw_name)
        for raw_name, parsed_name in field_map.items()
    ]
    ids = ["line_pos", "source_file"]
    values = lines.select(*ids, *unparsed).unpivot(
        ids, list(field_map), "column_name", "raw_value"
    )
    return values.filter(isnotnull("raw_value"))


def incomplete_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows with at least one null order field, with the null count in ``n_missing``."""
    with_null_counts = raw.withColumn("n_missing", count_nulls(*ORDER_FIELDS))
    return with_null_counts.filter(~all_present(*ORDER_FIELDS))
