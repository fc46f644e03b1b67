"""Estimate the change in the mean monthly death rate and its confidence interval.

All functions expect the output of ``select_valid_months``. Months are weighted equally, regardless
of birth count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, posexplode, struct, when

from tablecraft.functions.dates import AFTER, BEFORE
from tablecraft.functions.numbers import safe_divide
from tablecraft.operators.bootstrap import (
    bootstrap_means,
    resample,
    with_percentile_interval,
)
from tablecraft.operators.cleaning import keep_first

# Default number of bootstrap replicates and confidence level.
REPLICATES = 3000
CONFIDENCE = 0.95

SEED = 42

# Minimum number of months required on each side of a change point.
MIN_MONTHS_PER_SIDE = 6

# Candidate change points whose squared errors are within this tolerance are treated as ties.
_COST_TOLERANCE = 1e-12


def compute_mean_difference(
    months: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each period's month count and mean death rate, and the difference in means.

    ``mean_diff`` is after minus before, so a negative value means the death rate fell.
    """
    rates_by_period = {
        period: when(col("period") == period, col("proportion_deaths"))
        for period in (BEFORE, AFTER)
    }
    summary_df = months.groupBy(*group_cols).agg(
        *(count(rate).alias(f"n_{period}") for period, rate in rates_by_period.items()),
        *(
            avg(rate).alias(f"mean_{period}")
            for period, rate in rates_by_period.items()
        ),
    )
    return summary_df.withColumn("mean_diff", col("mean_after") - col("mean_before"))


def effect_per_clinic(months: DataFrame) -> DataFrame:
    """Compute the mean difference per clinic, excluding rows with a null clinic."""
    return compute_mean_difference(months.filter(isnotnull("clinic")), ["clinic"])


def resampled_months(months: DataFrame, seed: int = SEED) -> DataFrame:
    """Draw one bootstrap sample, stratified by period, and return each month's draw count."""
    return resample(months, ["period"], seed)


def pooled_replicates(
    months: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Return bootstrap replicates of the pooled mean difference, null if either period is empty."""
    replicate_ids_df = months.sparkSession.range(replicates, numPartitions=1).select(
        col("id").cast("int").alias("replicate")
    )
    differences_df = _bootstrap_differences(months, (), replicates, seed).select(
        posexplode("difference").alias("replicate", "mean_diff")
    )
    return replicate_ids_df.join(differences_df, "replicate", "left")


def pooled_interval(
    months: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Compute the mean difference across all clinics with a 95% bootstrap confidence interval."""
    interval_df = with_percentile_interval(
        _bootstrap_differences(months, (), replicates, seed), "difference", CONFIDENCE
    )
    summary_df = compute_mean_difference(months)
    bounds = interval_df.select(struct("ci_low", "ci_high")).scalar()
    return summary_df.withColumn("bounds", bounds).select(
        *summary_df.columns, "bounds.*"
    )


def interval_per_clinic(
    months: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Compute the mean difference and 95% bootstrap CI per clinic with data in both periods."""
    clinic_months_df = months.filter(isnotnull("clinic"))
    differences_df = _bootstrap_differences(
        clinic_months_df, ["clinic"], replicates, seed
    )
    intervals_df = with_percentile_interval(differences_df, "difference", CONFIDENCE)
    observed_df = compute_mean_difference(clinic_months_df, ["clinic"]).select(
        "clinic", "mean_diff"
    )
    return observed_df.join(intervals_df.hint("merge"), "clinic")


def _bootstrap_differences(
    months: DataFrame, group_cols: Sequence[str], replicates: int, seed: int
) -> DataFrame:
    """Return a ``difference`` array of bootstrap replicates for each group with both periods."""
    sign = when(col("period") == AFTER, 1).otherwise(-1)
    signed_df = months.withColumn("difference", sign * col("proportion_deaths"))
    means_df = bootstrap_means(
        signed_df, ["difference"], replicates, seed, by=group_cols, strata=["period"]
    )
    return means_df.filter(col("n_strata") == 2).drop("n_strata")


def detect_change_points(
    months: DataFrame, min_months: int = MIN_MONTHS_PER_SIDE
) -> DataFrame:
    """Find each clinic's change point with a two-segment piecewise-constant fit of its death rate.

    Rows are pre-aggregated by date, so window partition size is bounded by the number of dates.
    Minimising the squared error is equivalent to maximising the between-segment sum of squares.
    Ties are broken by the earliest date.
    """
    date_totals_df = (
        months.filter(isnotnull("clinic"))
        .groupBy("clinic", "date")
        .agg(count("*").alias("n"), F.sum("proportion_deaths").alias("sum"))
    )
    clinic_window = Window.partitionBy("clinic").orderBy("date")
    preceding_window = clinic_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = clinic_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_before = F.sum("n").over(preceding_window)
    sum_before = F.sum("sum").over(preceding_window)
    n_after = F.sum("n").over(full_window) - n_before
    sum_after = F.sum("sum").over(full_window) - sum_before
    candidates_df = date_totals_df.select(
        "clinic",
        "date",
        safe_divide(sum_before, n_before).alias("mean_before"),
        safe_divide(sum_after, n_after).alias("mean_after"),
        (safe_divide(n_before, n_before + n_after) * n_after).alias("weight"),
        when(n_before >= min_months, n_after >= min_months).alias("eligible"),
    ).filter("eligible")

    explained_ss = col("weight") * (col("mean_after") - col("mean_before")) ** 2
    is_best = explained_ss >= F.max(explained_ss).over(full_window) - _COST_TOLERANCE
    best_splits_df = candidates_df.withColumn("is_best", is_best).filter("is_best")
    change_points_df = best_splits_df.select(
        "clinic", col("date").alias("change_date"), "mean_before", "mean_after"
    )
    return keep_first(change_points_df, ["clinic"], "change_date")
