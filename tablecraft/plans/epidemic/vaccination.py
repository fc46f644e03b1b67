"""Vaccination and age structure reports built from the typed deaths and vaccinations panels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, regr_count, struct
from pyspark.sql.types import DecimalType

from tablecraft.functions.numbers import percentage, safe_divide
from tablecraft.functions.statistics import regression_intercept, pearson_corr, slope
from tablecraft.operators.ordering import rank_by
from tablecraft.operators.panels import latest
from tablecraft.plans.epidemic.mortality import (
    HOME_LOCATION,
    DEATH_PERCENTAGE_COLUMN,
    case_fatality_rate,
    population_death_percentage,
)
from tablecraft.plans.epidemic.pairing import joined
from tablecraft.plans.epidemic.panels import (
    DOSE_COUNT_COLUMNS,
    PANEL_KEY,
    is_country,
    filter_latest_date,
)
from tablecraft.sources.inputs import TEXT, TIMESTAMP
from tablecraft.sources.relations import replace_temp_table
from tablecraft.sources.tables import build_schema

# Default substring for filtering location names in the matching-locations view.
LOCATION_SUBSTRING = "States"

AGE_MEASURES = ("median_age", "aged_65_older", "aged_70_older")

STAGING_TABLE = "epi_staged_doses"
STAGING_SCHEMA = build_schema(
    location=TEXT,
    date=TIMESTAMP,
    population=DecimalType(18, 0),
    new_vaccinations=DecimalType(18, 0),
    total_vaccinations=DecimalType(18, 0),
)


def location_history(
    vaccinations: DataFrame, location: str = HOME_LOCATION
) -> DataFrame:
    """Return all vaccination rows for the given location."""
    return vaccinations.filter(col("location") == location)


def running_doses(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return daily and cumulative doses per country, excluding dates missing from either panel."""
    countries = deaths.filter(is_country()).select(
        "continent", *PANEL_KEY, "population"
    )
    joined_df = joined(
        countries, vaccinations.select(*PANEL_KEY, "new_vaccinations"), with_totals=True
    )
    return joined_df.select(
        *countries.columns, "new_vaccinations", "total_vaccinations"
    )


def add_doses_per_person(dose_totals: DataFrame) -> DataFrame:
    """Add cumulative doses per person, which may exceed 1, to the ``running_doses`` output."""
    return dose_totals.drop("continent").select("*", _doses_per_person_expr())


def stage_doses(dose_totals: DataFrame) -> DataFrame:
    """Write the ``running_doses`` output to the session's staging table with integral counts."""
    return replace_temp_table(
        STAGING_TABLE, STAGING_SCHEMA, dose_totals.select(STAGING_SCHEMA.names)
    )


def rank_by_doses_per_person(staged_doses: DataFrame) -> DataFrame:
    """Rank countries by doses per person on the latest date in the staging table."""
    latest_df = filter_latest_date(staged_doses).select(
        "location", "population", "total_vaccinations"
    )
    return rank_by(
        latest_df.select("*", _doses_per_person_expr()), "vaccinations_per_person"
    )


def _doses_per_person_expr() -> Column:
    return safe_divide("total_vaccinations", "population").alias(
        "vaccinations_per_person"
    )


def age_mortality(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return each country's mortality rate and age measures on the latest date."""
    # Filter both sides before the join to avoid shuffling earlier dates.
    is_latest_date = col("date") == latest(deaths, "date")
    joined_df = joined(
        deaths.filter(is_latest_date & is_country()),
        vaccinations.filter(is_latest_date),
    )
    return joined_df.select(
        "location",
        "population",
        "total_deaths",
        population_death_percentage(),
        *AGE_MEASURES,
    )


def fit_age_mortality(countries: DataFrame) -> DataFrame:
    """Regress mortality rate on each age measure in the ``age_mortality`` output.

    Returns the sample size, slope, intercept and Pearson correlation for each measure.
    """
    fits = [
        struct(
            lit(measure).alias("age_measure"),
            regr_count(DEATH_PERCENTAGE_COLUMN, measure).alias("n"),
            slope(measure, DEATH_PERCENTAGE_COLUMN).alias("slope"),
            regression_intercept(measure, DEATH_PERCENTAGE_COLUMN).alias("intercept"),
            pearson_corr(measure, DEATH_PERCENTAGE_COLUMN).alias("corr"),
        )
        for measure in AGE_MEASURES
    ]
    return countries.agg(array(*fits).alias("fits")).select(inline("fits"))


def country_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return the case fatality rate and vaccination coverage by country and date."""
    return _compute_coverage(joined(deaths.filter(is_country()), vaccinations))


def matching_coverage(
    deaths: DataFrame,
    vaccinations: DataFrame,
    text: str = LOCATION_SUBSTRING,
    as_pattern: bool = False,
) -> DataFrame:
    """Return the ``country_coverage`` metrics for locations whose name contains ``text``.

    Non-country locations are included. With ``as_pattern``, ``text`` is a ``LIKE`` pattern that
    must match the full name.
    """
    is_match = (
        col("location").like(text) if as_pattern else col("location").contains(text)
    )
    return _compute_coverage(
        joined(deaths.filter(is_match), vaccinations.filter(is_match))
    )


def _compute_coverage(joined_df: DataFrame) -> DataFrame:
    return joined_df.select(
        *PANEL_KEY,
        "population",
        "total_cases",
        "total_deaths",
        case_fatality_rate(),
        *DOSE_COUNT_COLUMNS,
        percentage("people_vaccinated", "population").alias("percent_vaccinated"),
        percentage("people_fully_vaccinated", "population").alias(
            "percent_fully_vaccinated"
        ),
    )
