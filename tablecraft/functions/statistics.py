"""Bivariate aggregates over rows where both columns are non-null; undefined results are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
)

from tablecraft.functions.nulls import all_present


def has_multiple_values(column: str, other_column: str) -> Column:
    """Check whether ``column`` has at least two distinct values where ``other_column`` is non-null.

    Variance is unreliable here: merging partial aggregates leaves rounding error instead of 0.
    """
    paired_values = when(all_present(other_column), col(column))
    return F.max(paired_values) > F.min(paired_values)


def slope(x: str, y: str) -> Column:
    """Return the slope of the least-squares regression of ``y`` on ``x``."""
    return when(has_multiple_values(x, y), regr_slope(y, x))


def regression_intercept(x: str, y: str) -> Column:
    """Return the intercept of the least-squares regression of ``y`` on ``x``."""
    return when(has_multiple_values(x, y), regr_intercept(y, x))


def pearson_corr(x: str, y: str) -> Column:
    """Compute Pearson's r without Spark's ``corr``, which raises on a constant column."""
    r = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(
        has_multiple_values(x, y) & has_multiple_values(y, x),
        when(F.abs(r) > 1, signum(r)).otherwise(r),
    )
