"""Yearly and monthly clinic death rates (deaths per birth)."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when

from tablecraft.functions.dates import label_period
from tablecraft.functions.nulls import all_present
from tablecraft.functions.numbers import safe_divide
from tablecraft.operators.aggregates import total
from tablecraft.operators.joins import lookup_join

# Date the hygiene intervention took effect.
INTERVENTION_DATE = dt.date(1847, 6, 1)

# Default clinics to compare.
FIRST_CLINIC = "clinic 1"
SECOND_CLINIC = "clinic 2"


def with_proportion(register: DataFrame, clinic: str | None = None) -> DataFrame:
    """Add ``proportion_deaths``, optionally filtering to one ``clinic``.

    The value is null if either count is null or births is zero.
    """
    df = register if clinic is None else register.filter(col("clinic") == clinic)
    return df.withColumn("proportion_deaths", safe_divide("deaths", "births"))


def compare_two_clinics(
    yearly_df: DataFrame, first: str = FIRST_CLINIC, second: str = SECOND_CLINIC
) -> DataFrame:
    """Return two clinics' death rates and their ``gap`` (first minus second), ordered by year."""

    def death_rate(clinic: str) -> Column:
        sums = (
            F.sum(when(col("clinic") == clinic, col(c))) for c in ("deaths", "births")
        )
        return safe_divide(*sums)

    return (
        yearly_df.filter(
            all_present("year", "births", "deaths") & col("clinic").isin(first, second)
        )
        .groupBy("year")
        .agg(
            death_rate(first).alias("proportion_1"),
            death_rate(second).alias("proportion_2"),
        )
        .withColumn("gap", col("proportion_1") - col("proportion_2"))
        .orderBy("year")
    )


def before_and_after(
    months: DataFrame, cutoff: dt.date = INTERVENTION_DATE
) -> DataFrame:
    """Add ``proportion_deaths`` and ``period``. The cutoff month is labelled as after."""
    return with_proportion(months).withColumn("period", label_period("date", cutoff))


def select_valid_months(
    months: DataFrame, cutoff: dt.date = INTERVENTION_DATE
) -> DataFrame:
    """Return the months with a non-null death rate and period."""
    valid_df = before_and_after(months, cutoff).filter(
        all_present("date", "proportion_deaths")
    )
    return valid_df.select("clinic", "date", "proportion_deaths", "period")


def rate_comparison(yearly_df: DataFrame) -> DataFrame:
    """Compare each clinic's yearly death rate with the pooled rate of all other clinics.

    Returns the number of years above that rate and the mean difference per clinic.
    """
    valid_df = yearly_df.filter(
        all_present("year", "deaths", "clinic") & (col("births") > 0)
    )
    clinic_totals_df = valid_df.groupBy("clinic", "year").agg(
        total("births"), total("deaths")
    )
    year_totals_df = valid_df.groupBy("year").agg(
        F.sum("births").alias("all_births"), F.sum("deaths").alias("all_deaths")
    )
    other_clinics_rate = safe_divide(
        col("all_deaths") - col("deaths"), col("all_births") - col("births")
    )
    return (
        lookup_join(clinic_totals_df, year_totals_df, ["year"])
        .withColumn("gap", safe_divide("deaths", "births") - other_clinics_rate)
        .filter(isnotnull("gap"))
        .groupBy("clinic")
        .agg(
            count("*").alias("n_years"),
            count_if(col("gap") > 0).alias("n_years_above"),
            avg("gap").alias("mean_gap"),
        )
        .withColumn("always_above", col("n_years") == col("n_years_above"))
    )
