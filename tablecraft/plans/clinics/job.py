"""Job entry points for the before-and-after study and the two-clinic comparison."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans.clinics import effect, rates
from tablecraft.sources.inputs import CLINIC_MONTHS, CLINIC_YEARS
from tablecraft.sources.outputs import OutputFolder


def run_study(
    spark: SparkSession,
    monthly: str,
    yearly: str,
    output: str,
    source_format: str = "parquet",
    cutoff: dt.date = rates.INTERVENTION_DATE,
    replicates: int = effect.REPLICATES,
    seed: int = effect.SEED,
    date_format: str | None = None,
) -> DataFrame:
    """Write yearly and monthly death rates and the intervention effect, and return ``effect``."""
    monthly_df = CLINIC_MONTHS.read(spark, monthly, source_format, date_format)
    yearly_df = CLINIC_YEARS.read(spark, yearly, source_format)
    valid_months_df = rates.select_valid_months(monthly_df, cutoff)
    with OutputFolder(spark, output).commit() as run:
        outputs = run.write_all(
            {
                "effect": partial(
                    effect.pooled_interval, valid_months_df, replicates, seed
                ),
                "yearly_rates": partial(rates.with_proportion, yearly_df),
                "monthly_rates": partial(rates.before_and_after, monthly_df, cutoff),
            }
        )
    return outputs["effect"]


def compare_clinics(
    spark: SparkSession,
    yearly: str,
    output: str,
    source_format: str = "parquet",
    first: str = rates.FIRST_CLINIC,
    second: str = rates.SECOND_CLINIC,
) -> DataFrame:
    """Write a comparison of two clinics' yearly death rates to ``side_by_side``."""
    yearly_df = CLINIC_YEARS.read(spark, yearly, source_format)
    with OutputFolder(spark, output).commit() as run:
        return run.write(
            "side_by_side", rates.compare_two_clinics(yearly_df, first, second)
        )
