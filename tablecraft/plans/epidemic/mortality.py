"""Case and mortality reports. Each report takes the full typed deaths panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from tablecraft.functions.numbers import percentage
from tablecraft.operators.ordering import rank_by, sort_rows
from tablecraft.plans.epidemic.panels import (
    PANEL_KEY,
    is_country,
    is_country_with_population,
    filter_latest_date,
)

# Default location for single-location reports.
HOME_LOCATION = "United States"

# Minimum case count for a country to be included in the fatality ranking.
MIN_CASES_FOR_RANKING = 100

# Aggregate locations included in the continent and income breakdowns.
CONTINENTS = ("Europe", "Asia", "North America", "South America", "Africa", "Oceania")
INCOME_BANDS = (
    "High income",
    "Upper middle income",
    "Lower middle income",
    "Low income",
)

INFECTED_PERCENTAGE_COLUMN = "population_infected_percentage"
DEATH_PERCENTAGE_COLUMN = "population_dead_from_covid_percentage"


def case_fatality_rate(output_col: str = "death_percentage") -> Column:
    """Return cumulative deaths as a percentage of cumulative cases."""
    return percentage("total_deaths", "total_cases").alias(output_col)


def population_infected_percentage(
    output_col: str = INFECTED_PERCENTAGE_COLUMN,
) -> Column:
    """Return cumulative cases as a percentage of the population."""
    return percentage("total_cases", "population").alias(output_col)


def population_death_percentage() -> Column:
    """Return cumulative deaths as a percentage of the population."""
    return percentage("total_deaths", "population").alias(DEATH_PERCENTAGE_COLUMN)


def sorted_panel(deaths: DataFrame) -> DataFrame:
    """Sort the panel by location and date."""
    return sort_rows(deaths, *PANEL_KEY)


def global_totals(deaths: DataFrame) -> DataFrame:
    """Sum cases and deaths over all countries and dates, and add the pooled case fatality rate."""
    totals_df = deaths.filter(is_country()).agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum("new_deaths").alias("total_deaths"),
    )
    return totals_df.select("*", case_fatality_rate("death_rate_percentage"))


def global_daily_metrics(deaths: DataFrame) -> DataFrame:
    """Aggregate country rows by date into new and cumulative cases, deaths and fatality rates."""

    def build_aggregates(prefix: str, rate_col: str) -> list[Column]:
        case_sum = F.sum(f"{prefix}_cases")
        death_sum = F.sum(f"{prefix}_deaths")
        return [
            case_sum.alias(f"world_{prefix}_cases"),
            death_sum.alias(f"world_{prefix}_deaths"),
            percentage(death_sum, case_sum).alias(rate_col),
        ]

    return (
        deaths.filter(is_country())
        .groupBy("date")
        .agg(
            *build_aggregates("new", "daily_death_percentage"),
            *build_aggregates("total", "total_death_percentage"),
        )
    )


def world_daily(deaths: DataFrame) -> DataFrame:
    """Return ``global_daily_metrics`` ordered by date."""
    return global_daily_metrics(deaths).orderBy("date")


def country_daily(deaths: DataFrame) -> DataFrame:
    """Return daily case and death counts for countries with a non-null population."""
    count_cols = ["new_cases", "total_cases", "new_deaths", "total_deaths"]
    return sorted_panel(
        deaths.filter(is_country_with_population()).select(*PANEL_KEY, *count_cols)
    )


def fatality_daily(deaths: DataFrame) -> DataFrame:
    """Return ``country_daily`` with the case fatality rate added."""
    return country_daily(deaths).select("*", case_fatality_rate())


def fatality_of_location(deaths: DataFrame, location: str = HOME_LOCATION) -> DataFrame:
    """Return the case fatality rate by date for one country or aggregate location."""
    location_df = deaths.filter((col("location") == location) & isnotnull("population"))
    return sort_rows(
        location_df.select(
            *PANEL_KEY, "total_cases", "total_deaths", case_fatality_rate()
        ),
        "date",
    )


def fatality_ranking(
    deaths: DataFrame, min_cases: int = MIN_CASES_FOR_RANKING
) -> DataFrame:
    """Rank countries by case fatality rate on the latest date.

    Countries with fewer than ``min_cases`` cases are excluded because their rates are too noisy.
    """
    rate_col = "death_rate_percentage"
    latest_df = filter_latest_date(deaths).filter(
        is_country() & (col("total_cases") >= min_cases)
    )
    return rank_by(
        latest_df.select(
            "location", "total_cases", "total_deaths", case_fatality_rate(rate_col)
        ),
        rate_col,
    )


def population_impact(deaths: DataFrame) -> DataFrame:
    """Return each country's cases and deaths as percentages of population on the latest date."""
    return (
        filter_latest_date(deaths)
        .filter(is_country() & isnotnull("total_cases"))
        .select("location", "population", "total_cases", "total_deaths")
        .select("*", population_infected_percentage(), population_death_percentage())
        .transform(sort_rows, "location")
    )


def infected_daily(deaths: DataFrame) -> DataFrame:
    """Return the percentage of population infected per country and date, in descending order."""
    rate_col = "percent_of_population_infected"
    return (
        deaths.filter(is_country_with_population())
        .select(
            *PANEL_KEY,
            "population",
            "total_cases",
            population_infected_percentage(rate_col),
        )
        .transform(sort_rows, desc(rate_col))
    )


def infected_ranking(deaths: DataFrame) -> DataFrame:
    """Rank countries by percentage of population infected on the latest date."""
    latest_df = filter_latest_date(deaths).filter(is_country_with_population())
    rates_df = latest_df.select(
        "location", "total_cases", "population", population_infected_percentage()
    )
    return rank_by(rates_df, INFECTED_PERCENTAGE_COLUMN)


def mortality_ranking(deaths: DataFrame) -> DataFrame:
    """Rank countries by deaths as a percentage of population on the latest date, nulls last."""
    latest_df = filter_latest_date(deaths).filter(is_country())
    return rank_by(
        latest_df.select(
            "location", "total_deaths", "population", population_death_percentage()
        ),
        DEATH_PERCENTAGE_COLUMN,
    )


def death_count_ranking(deaths: DataFrame) -> DataFrame:
    """Rank countries by cumulative deaths on the latest date."""
    latest_df = filter_latest_date(deaths).filter(is_country_with_population())
    counts_df = latest_df.select("location", col("total_deaths").alias("covid_deaths"))
    return rank_by(counts_df, "covid_deaths")


def continent_totals(
    deaths: DataFrame, continents: Sequence[str] = CONTINENTS
) -> DataFrame:
    """Return total infections and deaths per continent, ordered by deaths descending."""
    return _summary_location_totals(deaths, continents).toDF(
        "location", "total_infections", "total_deaths"
    )


def income_totals(deaths: DataFrame, bands: Sequence[str] = INCOME_BANDS) -> DataFrame:
    """Return total infections and deaths per income band, ordered by deaths descending."""
    return _summary_location_totals(deaths, bands).withColumnRenamed(
        "location", "income_level"
    )


def _summary_location_totals(deaths: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Sum cases and deaths from the source's aggregate rows instead of rolling up country rows."""
    return (
        deaths.filter(~is_country() & col("location").isin(*locations))
        .groupBy("location")
        .agg(
            F.sum("new_cases").alias("infections"), F.sum("new_deaths").alias("deaths")
        )
        .orderBy(desc("deaths"))
    )
