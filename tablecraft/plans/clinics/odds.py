"""Estimate the intervention odds ratio using logistic regression with clinic fixed effects.

Each clinic is aggregated to four counts, and its maximum-likelihood baseline has a closed form for
a given odds ratio. The one remaining parameter is fitted with Newton's method using one small
aggregation per iteration, so the fit scales to any number of clinics.
"""

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, when

from tablecraft.functions.dates import AFTER, label_period
from tablecraft.functions.nulls import all_present
from tablecraft.functions.numbers import safe_divide
from tablecraft.operators.aggregates import total
from tablecraft.operators.reshaping import create_single_row_df
from tablecraft.plans.clinics.rates import INTERVENTION_DATE
from tablecraft.scratch import checkpoint

_MAX_ITERATIONS = 100
_MAX_STEP_SIZE = 2.0

# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-7


def adjusted_effect(
    monthly_df: DataFrame, cutoff: dt.date = INTERVENTION_DATE
) -> DataFrame:
    """Return one row with the clinic and birth counts and the maximum-likelihood (log) odds ratio.

    The estimate is null if the log odds ratio would be infinite, e.g. when there are no deaths
    after the intervention.
    """
    clinics_df = checkpoint(_select_informative_clinics(monthly_df, cutoff))
    births, deaths = col("births"), col("deaths")
    births_after = col("births_after")
    deaths_after = col("deaths_after")
    deaths_before = deaths - deaths_after
    n_clinics, n_births, mh_numerator, mh_denominator = clinics_df.agg(
        count("*"),
        total("births"),
        F.sum(deaths_after / births * (births - births_after - deaths_before)),
        F.sum(deaths_before / births * (births_after - deaths_after)),
    ).first()

    # Start from the Mantel-Haenszel estimate, which is finite if and only if the MLE is.
    estimate = [None, None]
    if mh_numerator and mh_denominator:
        log_odds_ratio = _maximise_likelihood(
            clinics_df, math.log(mh_numerator / mh_denominator)
        )
        estimate = [log_odds_ratio, math.exp(log_odds_ratio)]
    schema = (
        "n_clinics bigint, n_births bigint, log_odds_ratio double, odds_ratio double"
    )
    return create_single_row_df(
        monthly_df.sparkSession, schema, n_clinics, n_births, *estimate
    )


def _select_informative_clinics(monthly_df: DataFrame, cutoff: dt.date) -> DataFrame:
    """Aggregate total and post-intervention births and deaths per clinic.

    Only clinics with births in both periods and with both deaths and survivors are included.
    """
    has_valid_counts = (col("births") > 0) & col("deaths").between(0, col("births"))
    is_after = label_period("date", cutoff) == AFTER
    return (
        monthly_df.filter(all_present("date", "clinic") & has_valid_counts)
        .withColumns(
            {
                f"{name}_after": when(is_after, col(name))
                for name in ("births", "deaths")
            }
        )
        .groupBy("clinic")
        .agg(*map(total, ("births", "deaths", "births_after", "deaths_after")))
        .filter(col("births_after").between(1, col("births") - 1))
        .filter(col("deaths").between(1, col("births") - 1))
        .drop("clinic")
    )


def _maximise_likelihood(clinics_df: DataFrame, estimate: float) -> float:
    """Fit the log odds ratio with Newton's method, bisecting if a step would leave the bracket."""
    low, high = -math.inf, math.inf
    for _ in range(_MAX_ITERATIONS):
        score, information = _score_and_information(clinics_df, math.exp(estimate))
        step = max(-_MAX_STEP_SIZE, min(_MAX_STEP_SIZE, score / information))
        if abs(step) < _STEP_TOLERANCE:
            return estimate + step
        low, high = (estimate, high) if step > 0 else (low, estimate)
        estimate = estimate + step if low < estimate + step < high else (low + high) / 2
    raise RuntimeError(f"the odds ratio did not converge in {_MAX_ITERATIONS} steps")


def _score_and_information(
    clinics_df: DataFrame, odds_ratio: float
) -> tuple[float, float]:
    """Compute the score and Fisher information for the log odds ratio.

    The score is observed minus expected post-intervention deaths, and the information is its
    negative derivative.
    """
    births, deaths, births_after = (
        col(name).cast("double") for name in ("births", "deaths", "births_after")
    )
    births_before = births - births_after

    # Given the clinic's marginal totals, the expected post-intervention deaths e satisfy:
    #     e * (births_before - deaths + e) = odds_ratio * (births_after - e) * (deaths - e)
    # Solve the quadratic in a form that avoids catastrophic cancellation.
    linear_coef = births_before - deaths + odds_ratio * (births_after + deaths)
    sqrt_discriminant = sqrt(
        (births_before - deaths) ** 2
        + (odds_ratio * (births_after - deaths)) ** 2
        + 2 * odds_ratio * (births_before * births_after + deaths * (births - deaths))
    )
    solution = when(
        linear_coef > 0,
        2 * odds_ratio * births_after * deaths / (linear_coef + sqrt_discriminant),
    ).otherwise(safe_divide(sqrt_discriminant - linear_coef, lit(2 - 2 * odds_ratio)))

    expected = col("expected")
    variance_after = expected * (births_after - expected) / births_after
    variance_before = (
        (deaths - expected) * (births_before - deaths + expected) / births_before
    )
    return (
        clinics_df.withColumn("expected", solution)
        .agg(
            F.sum(col("deaths_after") - expected),
            F.sum(
                safe_divide(
                    variance_after * variance_before, variance_after + variance_before
                )
            ),
        )
        .first()
    )
