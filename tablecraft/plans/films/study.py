"""Analyze how gross relates to budget and other features of the cleaned films."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    least,
    lit,
    struct,
)

from tablecraft.functions.nulls import all_present
from tablecraft.functions.numbers import integer_divide
from tablecraft.operators.categories import encode_categories
from tablecraft.operators.correlation import correlation_pairs, variance_explained
from tablecraft.operators.ordering import top_n_rows
from tablecraft.operators.regression import confidence_band, fit_least_squares
from tablecraft.scratch import checkpoint

# Default top-N size, and the Pearson r above which two features count as strongly correlated.
TOP_FILMS = 25
STRONG_CORRELATION = 0.5

SCATTER_BINS = 50

BAND_GRID_POINTS = 100
BOOTSTRAP_REPLICATES = 1000
BAND_CONFIDENCE = 0.95
SEED = 42

NUMERIC_FACTORS = ("score", "votes", "budget", "runtime")
CATEGORICAL_FACTORS = (
    "rating",
    "genre",
    "director",
    "writer",
    "star",
    "country",
    "company",
)

_AXES = ("budget", "gross")


def top_grossing(films: DataFrame, count: int = TOP_FILMS) -> DataFrame:
    """Return the highest-grossing films, breaking ties by name and then by the other columns."""
    # Spark pushes this filter below the deduplication, so only candidate rows are shuffled.
    top_values = (
        films.select("gross").dropna().distinct().orderBy(desc("gross")).head(count)
    )
    if len(top_values) == count:
        films = films.filter(col("gross") >= top_values[-1]["gross"])
    tiebreakers = [asc_nulls_last(name) for name in films.columns if name != "gross"]
    return top_n_rows(films, [desc_nulls_last("gross"), *tiebreakers], count)


def budget_vs_gross(films: DataFrame) -> DataFrame:
    """Return films with both budget and gross, plus the OLS coefficients and fitted gross."""
    points = films.filter(all_present(*_AXES)).select(
        "name", *(col(axis).cast("double") for axis in _AXES)
    )
    coefficients = (
        fit_least_squares(points, *_AXES).select(struct("slope", "intercept")).scalar()
    )
    fitted = col("line.intercept") + col("line.slope") * col("budget")
    return points.withColumn("line", coefficients).select(
        *points.columns, fitted.alias("fitted_gross"), "line.*"
    )


def fit_confidence_band(
    films: DataFrame, replicates: int = BOOTSTRAP_REPLICATES, seed: int = SEED
) -> DataFrame:
    """Regress gross on budget, with a 95% bootstrap confidence band over the budget range."""
    band = confidence_band(
        films, *_AXES, BAND_GRID_POINTS, replicates, BAND_CONFIDENCE, seed
    )
    return band.withColumnsRenamed({"x": "budget", "fitted": "fitted_gross"})


def compute_scatter_density(films: DataFrame, bins: int = SCATTER_BINS) -> DataFrame:
    """Count films in equal-width budget and gross bins, so data of any size can be plotted."""
    points = checkpoint(films.select(*_AXES).dropna())
    bounds = points.agg(
        *(array(F.min(axis), F.max(axis)).alias(axis) for axis in _AXES)
    ).first()

    def assign_bin(axis: str) -> Column:
        low, high = bounds[axis]
        if low == high:
            return lit(0)
        # Use decimal arithmetic so rounding error cannot put a boundary value in the lower bin.
        offset = col(axis).cast("decimal(20,0)") - low
        return least(integer_divide(offset * bins, Decimal(high - low)), lit(bins - 1))

    binned = points.select(
        *(assign_bin(axis).cast("int").alias(f"{axis}_bin") for axis in _AXES)
    )
    return binned.groupBy(binned.columns).agg(F.count("*").alias("n_films"))


def numeric_correlation(films: DataFrame) -> DataFrame:
    """Return pairwise correlations of the numeric columns, ascending with nulls last."""
    return correlation_pairs(films).orderBy(asc_nulls_last("corr"))


def encoded_correlation(films: DataFrame) -> DataFrame:
    """Return pairwise correlations of all columns after label-encoding the string columns.

    Codes are assigned alphabetically, so a low r does not rule out an association with a string
    column. Use ``compute_explained_variance`` for that.
    """
    return numeric_correlation(encode_categories(films))


def filter_strong_correlations(
    correlations: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Return pairs with a positive correlation strictly above the threshold, weakest first."""
    # Round so floating-point error cannot push a correlation equal to the threshold above it.
    return (
        correlations.filter(F.round("corr", 13) > threshold).drop("n").orderBy("corr")
    )


def compute_explained_variance(films: DataFrame) -> DataFrame:
    """Compute the proportion of variance in gross explained by each factor individually."""
    films_with_gross = checkpoint(
        films.filter(isnotnull("gross")).select(
            "gross", *NUMERIC_FACTORS, *CATEGORICAL_FACTORS
        )
    )
    return variance_explained(
        films_with_gross, "gross", NUMERIC_FACTORS, CATEGORICAL_FACTORS
    )
