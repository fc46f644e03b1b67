"""Date, timestamp and cutoff expressions that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    hour,
    lit,
    make_dt_interval,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

from tablecraft.functions.columns import ColumnOrName, as_column

BEFORE = "before"
AFTER = "after"

SHORT_TIMESTAMP_FORMAT = "MM/dd/yy HH:mm"
_SHORT_TIMESTAMP_PATTERN = r"^\d\d/\d\d/\d\d \d\d:\d\d\z"


def parse_short_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse ``MM/dd/yy HH:mm``, reading the year as 20yy; return null if invalid.

    ``try_to_timestamp`` would shift times that fall in a DST gap of the session time zone, so the
    string is rearranged into ISO format and cast to ``timestamp_ntz`` instead.
    """
    text = as_column(text)
    month, day, year = (text.substr(start, 2) for start in (1, 4, 7))
    iso = concat(lit("20"), year, lit("-"), month, lit("-"), day, text.substr(9, 6))
    return when(text.rlike(_SHORT_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_timestamp(
    text: ColumnOrName, time_format: str = SHORT_TIMESTAMP_FORMAT
) -> Column:
    """A real wall-clock time in a Spark datetime pattern, such as ``d.M.yyyy H:mm``; else null."""
    if time_format == SHORT_TIMESTAMP_FORMAT:
        return parse_short_timestamp(text)
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(utc_timestamp), epoch)


def parse_date(text: ColumnOrName, date_format: str | None = None) -> Column:
    """Parse a date with a Spark datetime pattern (ISO by default); return null if invalid."""
    value = (
        as_column(text) if date_format is None else parse_timestamp(text, date_format)
    )
    return value.try_cast("date")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would use the session time zone."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def label_period(date: ColumnOrName, cutoff: dt.date) -> Column:
    """Label dates before the cutoff as ``before`` and the rest as ``after``; nulls stay null."""
    date = as_column(date)
    cutoff_date = lit(cutoff.isoformat()).cast("date")
    return when(date < cutoff_date, BEFORE).when(date >= cutoff_date, AFTER)
