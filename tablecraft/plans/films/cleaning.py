"""Clean raw film data: cast measures to integers, deduplicate and split the release date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, get, isnotnull, regexp_extract

from tablecraft.functions.numbers import finite_or_null, truncate_to_bigint
from tablecraft.functions.text import empty_to_null, split_literal

INTEGER_COLUMNS = ("votes", "budget", "gross")

# Token index of each date part in a release string such as "May 4, 1999 (Peru)".
RELEASE_PART_INDEXES = {"released_year": 2, "released_month": 0, "released_day": 1}

_YEAR_PATTERN = r"(?<![0-9])[0-9]{4}(?![0-9])"


def split_release_date() -> dict[str, Column]:
    """Split ``released`` by position into unparsed year, month and day strings.

    The parts are misaligned for shorter formats such as "1999 (Peru)".
    """
    tokens = split_literal("released", " ", max_cuts=3)
    return {name: get(tokens, index) for name, index in RELEASE_PART_INDEXES.items()}


def clean(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate films after dropping the unreliable ``year`` column."""
    numeric_exprs = {
        name: finite_or_null(name) for name, dtype in raw.dtypes if dtype == "double"
    }
    numeric_exprs |= {name: truncate_to_bigint(name) for name in INTEGER_COLUMNS}
    # The date parts derive from ``released``, so add them after distinct() to shuffle less data.
    return (
        raw.drop("year")
        .withColumns(numeric_exprs)
        .distinct()
        .withColumns(split_release_date())
    )


def audit_release_years(raw: DataFrame) -> DataFrame:
    """Count rows by the difference between the year in ``released`` and the ``year`` column.

    ``n_misread`` counts rows where ``released`` contains a year that the positional split misses.
    """
    extracted_year = empty_to_null(regexp_extract("released", _YEAR_PATTERN, 0))
    years_df = raw.select(
        "year",
        extracted_year.alias("written"),
        split_release_date()["released_year"].alias("split"),
    )
    is_misparsed = isnotnull("written") & ~col("written").eqNullSafe(col("split"))
    return years_df.groupBy(
        (col("written").cast("bigint") - col("year")).alias("year_gap")
    ).agg(count("*").alias("n_rows"), count_if(is_misparsed).alias("n_misread"))
