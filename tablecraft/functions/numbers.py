"""Numeric string parsing, NaN handling and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    floor,
    get,
    lit,
    nanvl,
    size,
    substring_index,
    try_divide,
    when,
)

from tablecraft.functions.columns import ColumnOrName, as_column

# Spark's casts also accept "1e3", "NaN" and "2d", so strings are validated before casting.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"

_BIGINT_LIMIT = float(2**63)


def parse_whole(text: ColumnOrName) -> Column:
    """Parse a plain decimal string and truncate it to a bigint; null if invalid or on overflow."""
    integer_part = substring_index(text, ".", 1)
    return when(as_column(text).rlike(DECIMAL_PATTERN), integer_part.try_cast("bigint"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double; null for formats like ``$9.99`` or ``1,299.00``."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def infer_narrowest_type(text: ColumnOrName) -> Column:
    """Aggregate to ``bigint`` or ``double`` if all non-null values fit it, else ``string``."""
    text = as_column(text)
    is_integer = when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")).isNotNull()
    type_rank = (
        when(is_integer, 0)
        .when(text.rlike(DECIMAL_PATTERN), 1)
        .when(text.isNotNull(), 2)
    )
    return get(lit(["bigint", "double", "string"]), coalesce(F.max(type_rank), lit(2)))


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    return nanvl(column, lit(None))


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), as_column(column))


def truncate_to_bigint(column: ColumnOrName) -> Column:
    """Truncate a double to a bigint; return null if it is not finite or would overflow."""
    column = as_column(column)
    return when(
        (column >= -_BIGINT_LIMIT) & (column < _BIGINT_LIMIT), column.cast("bigint")
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if an operand is null or the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total``, or null if an operand is null or ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def integer_divide(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Perform exact integer division, avoiding the cast to double that ``/`` applies."""
    return call_function("div", as_column(numerator), lit(denominator))


def interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Linearly interpolate between ``low`` and ``high`` by ``fraction``."""
    return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)


def sorted_array_quantile(values: ColumnOrName, probability: float) -> Column:
    """Return the linearly interpolated quantile of an array sorted in ascending order."""
    position = (size(values) - 1) * probability
    low = get(values, floor(position).cast("int"))
    high = get(values, ceil(position).cast("int"))
    return interpolate(low, high, position % 1)
