import numpy as np
import pytest

from tablecraft.operators.regression import (
    confidence_band,
    fit_huber,
    fit_least_squares,
)
from tests.support import assert_same_rows


def create_points_df(spark, x, y):
    rows = [*zip(map(float, x), map(float, y), strict=True), (None, 1.0), (1.0, None)]
    return spark.createDataFrame(rows, "x double, y double")


def test_regression_is_undefined_for_constant_x(spark):
    df = create_points_df(spark, [0.1] * 41, range(41)).repartition(7)
    assert_same_rows(fit_least_squares(df, "x", "y"), [(41, None, None)])
    assert_same_rows(fit_huber(df, "x", "y"), [(41, None, None, None)])
    assert confidence_band(df, "x", "y", 5, 100, 0.95, seed=1).isEmpty()


@pytest.mark.parametrize("n", [3, 2500])
def test_confidence_band_matches_reference_bootstrap(spark, n):
    rng = np.random.default_rng(9)
    x = 1e9 + rng.lognormal(15, 1, n)
    y = 2 * x + (x - 1e9) * rng.normal(size=n)
    band = confidence_band(
        create_points_df(spark, x, y), "x", "y", 7, 1000, 0.95, seed=1
    )
    band = band.orderBy("grid_no").toPandas()

    grid = np.linspace(x.min(), x.max(), 7)
    resamples = [idx for idx in rng.integers(n, size=(4000, n)) if np.ptp(x[idx])]
    predictions = [
        np.polyval(np.polyfit(x[idx] - 1e9, y[idx], 1), grid - 1e9) for idx in resamples
    ]
    bounds = np.quantile(predictions, [0.005, 0.06, 0.94, 0.995], axis=0) + [
        [-1],
        [1],
        [-1],
        [1],
    ]
    assert band["x"].tolist() == pytest.approx(grid)
    assert band["fitted"].tolist() == pytest.approx(
        np.polyval(np.polyfit(x, y, 1), grid)
    )
    assert band["band_low"].between(bounds[0], bounds[1]).all()
    assert band["band_high"].between(bounds[2], bounds[3]).all()


@pytest.mark.parametrize(("n", "seed"), [(5, 1), (6, 2), (400, 3)])
def test_huber_fit_has_zero_loss_gradient(spark, n, seed):
    rng = np.random.default_rng(seed)
    x = rng.lognormal(16, 1, n)
    y = 2 * x + 1e6 * rng.standard_cauchy(n)
    fit = fit_huber(create_points_df(spark, x, y), "x", "y").first()

    assert fit["n"] == n
    assert fit["delta"] == pytest.approx(
        2 * np.median(np.abs(y - np.polyval(np.polyfit(x, y, 1), x)))
    )
    clipped_resid = np.clip(
        (y - fit["intercept"] - fit["slope"] * x) / fit["delta"], -1, 1
    )
    assert [
        clipped_resid.mean(),
        (clipped_resid * x).mean() / x.mean(),
    ] == pytest.approx([0, 0], abs=1e-9)


@pytest.mark.parametrize("x", [[1, 2], [1, 2, 3, 4], [3e7, 1e8 / 3, 7e7, 9.1e7, 1e6]])
def test_huber_fit_recovers_line_from_collinear_points(spark, x):
    fit = fit_huber(
        create_points_df(spark, x, [3 * value + 50 for value in x]), "x", "y"
    ).first()
    assert fit[1:] == pytest.approx((0, 3, 50), abs=1e-6)
