"""Column expressions for splitting, recoding and normalizing strings."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    ltrim,
    nullif,
    replace,
    split,
    substring_index,
    try_element_at,
    upper,
    when,
)

from tablecraft.functions.columns import ColumnOrName, as_column


def substring_before(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def substring_after(text: ColumnOrName, separator: str) -> Column:
    """Return everything after the first separator, including later ones; null if there is none."""
    return get(split_literal(text, separator, max_cuts=1), 1)


def split_literal(
    text: ColumnOrName, separator: str, max_cuts: int | None = None
) -> Column:
    """Split on a literal separator; consecutive separators produce an empty string."""
    return split(text, re.escape(separator), -1 if max_cuts is None else max_cuts + 1)


def split_part_from_end(text: ColumnOrName, separator: str, position: int) -> Column:
    """Return the part at the 1-based ``position`` from the end, or null if out of range."""
    return try_element_at(split_literal(text, separator), lit(-position))


def first_word(text: ColumnOrName) -> Column:
    """Return the first space-separated word, or an empty string for blank text."""
    return substring_before(ltrim(text), " ")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def recode(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace the mapped values and leave all others, including null, unchanged."""
    text = as_column(text)
    return coalesce(
        *(when(text == old, new) for old, new in replacements.items()), text
    )


def normalize_match_key(text: ColumnOrName) -> Column:
    """Uppercase the text and remove spaces, for case- and space-insensitive matching."""
    return upper(replace(text, lit(" "), lit("")))
