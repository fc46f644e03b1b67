"""Column expressions for parsing individual CSV lines into fields.

Spark's ``from_csv`` silently repairs malformed quoting and needs the column count up front.
These expressions detect malformed lines and support any number of fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from tablecraft.functions.columns import ColumnOrName, as_column

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

# Matches a comma and one quoted or unquoted field, anchored at the end of the previous match.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields. A quote
# inside an unquoted field, such as an inch mark, is treated as a literal.
_NEXT_FIELD_PATTERN = r'\G,("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def extract_raw_fields(line: ColumnOrName) -> Column:
    """Split a line into fields with quotes preserved, stopping at the first quoting error."""
    return regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD_PATTERN), 1)


def is_fully_parsed(fields: ColumnOrName, line: ColumnOrName) -> Column:
    """Return true if ``extract_raw_fields`` consumed the whole line, i.e. its quoting is valid."""
    return array_join(fields, ",") == as_column(line)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def field_value(field: Column) -> Column:
    """Return the unquoted value of a raw field, or null for a quoted or unquoted null token."""
    null_values = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    return when(~array_contains(lit(null_values), field), unquote(field))
