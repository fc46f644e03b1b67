"""Simple linear regression. Each pass over the data is one aggregation returning a few values."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    percentile,
    regr_count,
    sequence,
    when,
)

from tablecraft.functions.statistics import regression_intercept, slope
from tablecraft.operators.bootstrap import bootstrap_means
from tablecraft.operators.ordering import exact_quantiles
from tablecraft.operators.reshaping import create_single_row_df
from tablecraft.scratch import checkpoint

_MAX_ITERATIONS = 200

# Relative differences below this tolerance are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12


def fit_least_squares(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a line to the non-null points and return one row of ``n``, ``slope``, ``intercept``."""
    return df.agg(
        regr_count(y, x).alias("n"),
        slope(x, y).alias("slope"),
        regression_intercept(x, y).alias("intercept"),
    )


class _Points(NamedTuple):
    """Checkpointed non-null ``x`` and ``y`` points, with their x range and least-squares fit."""

    rows: DataFrame
    n: int
    low_x: float | None
    high_x: float | None
    mean_x: float | None
    mean_y: float | None
    slope: float | None

    @classmethod
    def of(cls, df: DataFrame, x: str, y: str) -> "_Points":
        non_null = df.select(col(x).cast("double"), col(y).cast("double")).dropna()
        rows = checkpoint(non_null.toDF("x", "y"))
        summary = [
            count("*"),
            F.min("x"),
            F.max("x"),
            avg("x"),
            avg("y"),
            slope("x", "y"),
        ]
        return cls(rows, *rows.agg(*summary).first())

    def centred(self) -> DataFrame:
        """Return each point's centred and scaled x as ``u`` and least-squares residual as ``r``."""
        offset = col("x") - self.mean_x
        return self.rows.select(
            (offset / (self.high_x - self.low_x)).alias("u"),
            (col("y") - self.mean_y - self.slope * offset).alias("r"),
        )


def confidence_band(
    df: DataFrame,
    x: str,
    y: str,
    grid_points: int,
    replicates: int,
    confidence: float,
    seed: int,
) -> DataFrame:
    """Evaluate the least-squares line and its bootstrap percentile band on a uniform ``x`` grid.

    Returns ``grid_no``, ``x``, ``fitted``, ``band_low`` and ``band_high``, or no rows if x has
    fewer than two distinct values. Resamples with constant x cannot be fitted and are skipped.
    """
    points = _Points.of(df, x, y)
    if points.slope is None:
        schema = (
            "grid_no int, x double, fitted double, band_low double, band_high double"
        )
        return df.sparkSession.createDataFrame([], schema)

    # Refitting the residuals gives each replicate's line as a small correction to the original fit.
    u, r = col("u"), col("r")
    moments = points.centred().withColumns({"uu": u * u, "ur": u * r})
    means = bootstrap_means(moments, moments.columns, replicates, seed)
    variance = col("uu") - u * u
    refits = means.select(inline(arrays_zip(*moments.columns))).filter(
        variance > _NOISE_TOLERANCE * col("uu")
    )

    x_range = points.high_x - points.low_x
    grid_x = points.low_x + col("grid_no") * x_range / (grid_points - 1)
    fitted = points.mean_y + points.slope * (grid_x - points.mean_x)
    correction = r + (col("ur") - u * r) / variance * (
        (grid_x - points.mean_x) / x_range - u
    )
    tail_prob = (1 - confidence) / 2
    return (
        refits.withColumn("grid_no", explode(sequence(lit(0), lit(grid_points - 1))))
        .groupBy("grid_no")
        .agg(percentile(correction, [tail_prob, 1 - tail_prob]).alias("band"))
        .select(
            "grid_no",
            grid_x.alias("x"),
            fitted.alias("fitted"),
            (fitted + col("band")[0]).alias("band_low"),
            (fitted + col("band")[1]).alias("band_high"),
        )
    )


def fit_huber(df: DataFrame, x: str, y: str, delta_factor: float = 2.0) -> DataFrame:
    """Fit a Huber regression and return one row of ``n``, ``delta``, ``slope``, ``intercept``.

    The loss is linear rather than quadratic for residuals beyond ``delta``, which is
    ``delta_factor`` times the median absolute least-squares residual. If ``delta`` is 0, the
    least-squares fit is returned.
    """
    schema = "n bigint, delta double, slope double, intercept double"
    points = _Points.of(df, x, y)
    if points.slope is None:
        return create_single_row_df(df.sparkSession, schema, points.n, None, None, None)

    residuals = points.centred()
    median = exact_quantiles(
        residuals.select(F.abs("r").alias("size")), "size", {"median": 0.5}
    )
    delta = delta_factor * median.first()["median"]
    intercept_adj, slope_adj = (
        _minimise_huber_loss(residuals, delta) if delta > 0 else (0.0, 0.0)
    )
    huber_slope = points.slope + slope_adj / (points.high_x - points.low_x)
    intercept = points.mean_y + intercept_adj - huber_slope * points.mean_x
    return create_single_row_df(
        df.sparkSession, schema, points.n, delta, huber_slope, intercept
    )


class _HuberState(NamedTuple):
    """A line's mean Huber loss, negative gradient, and inlier and outlier curvature matrices."""

    line: np.ndarray
    loss: float
    downhill: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def at(cls, residuals: DataFrame, delta: float, coefs: np.ndarray) -> "_HuberState":
        u = col("u")
        error = col("r") - float(coefs[0]) - float(coefs[1]) * u
        clipped = greatest(lit(-delta), least(lit(delta), error))
        w_inlier = (F.abs(error) <= delta).cast("double")
        w_outlier = when(F.abs(error) > delta, delta / F.abs(error)).otherwise(0.0)
        curvature = [
            w * power for w in (w_inlier, w_outlier) for power in (1, u, u, u * u)
        ]
        terms = [clipped * (error - clipped / 2), clipped, clipped * u, *curvature]
        means = np.array(residuals.agg(*map(avg, terms)).first())
        return cls(
            coefs,
            means[0],
            means[1:3],
            means[3:7].reshape(2, 2),
            means[7:].reshape(2, 2),
        )


def _minimise_huber_loss(residuals: DataFrame, delta: float) -> tuple[float, float]:
    """Return the Huber intercept and slope of ``r`` on ``u``, using damped Newton steps.

    Full damping gives a reweighted least-squares step, which never increases the loss. No damping
    gives Newton's step, which is exact once no point switches between inlier and outlier.
    """
    best = _HuberState.at(residuals, delta, np.zeros(2))
    damping = 0.1
    for _ in range(_MAX_ITERATIONS):
        step = np.linalg.lstsq(
            best.inner + damping * best.outer, best.downhill, rcond=None
        )[0]
        is_stationary = np.abs(best.downhill).max() <= _NOISE_TOLERANCE * delta
        if (
            is_stationary
            or np.abs(step).max() <= _NOISE_TOLERANCE * np.abs(best.line).max()
        ):
            return float(best.line[0]), float(best.line[1])
        trial = _HuberState.at(residuals, delta, best.line + step)
        if damping == 1 or trial.loss <= best.loss * (1 + _NOISE_TOLERANCE):
            best = trial
            damping = max(damping / 10, _NOISE_TOLERANCE)
        else:
            damping = min(damping * 4, 1)
    raise RuntimeError(f"the Huber fit did not converge in {_MAX_ITERATIONS} passes")
