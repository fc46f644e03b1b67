"""Type casting for the two raw panels and filters shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from tablecraft.functions.nulls import all_present
from tablecraft.functions.numbers import nan_to_null, parse_whole
from tablecraft.operators.panels import latest

PANEL_KEY = ["location", "date"]

# Count columns that arrive as strings in the source data.
DEATH_COUNT_COLUMNS = ("new_deaths", "total_deaths")
DOSE_COUNT_COLUMNS = (
    "new_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
)


def cast_panel_types(raw_df: DataFrame) -> DataFrame:
    """Parse counts as integers and replace NaN with null in either panel or the revision feed."""
    double_exprs = {
        name: nan_to_null(name) for name, dtype in raw_df.dtypes if dtype == "double"
    }
    count_exprs = {
        name: parse_whole(name)
        for name in raw_df.columns
        if name in DEATH_COUNT_COLUMNS + DOSE_COUNT_COLUMNS
    }
    return raw_df.withColumns(double_exprs | count_exprs)


def is_country() -> Column:
    """Return a predicate that excludes aggregate rows (continents, income bands and the world)."""
    return isnotnull("continent")


def is_country_with_population() -> Column:
    """Return a predicate that matches country rows with a non-null population."""
    return all_present("continent", "population")


def filter_latest_date(panel_df: DataFrame) -> DataFrame:
    """Filter to the panel's latest date, dropping locations that stopped reporting earlier."""
    return panel_df.filter(col("date") == latest(panel_df, "date"))
