import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tablecraft.plans.clinics import effect, job, odds, queries, rates, sql
from tablecraft.sources.inputs import CLINIC_MONTHS
from tablecraft.sources.outputs import OutputFolder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    named_params,
    collect_rows,
    run_sql,
)

REFERENCE_SQL = {
    queries.side_by_side: sql.TWO_CLINIC_COMPARISON,
    queries.yearly_rates: sql.YEARLY_RATES,
    queries.monthly_rates: sql.MONTHLY_RATES,
    queries.before_and_after: sql.BEFORE_AND_AFTER,
    queries.rate_comparison: sql.RATE_COMPARISON,
    queries.pooled_effect: sql.POOLED_EFFECT,
    queries.effect_per_clinic: sql.EFFECT_PER_CLINIC,
    queries.change_points: sql.CHANGE_POINTS,
}

MAY = dt.date(1847, 5, 1)
JUNE = dt.date(1847, 6, 1)


@pytest.mark.parametrize(("query", "statement"), named_params(REFERENCE_SQL))
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.fixture
def usable(data_dir) -> pd.DataFrame:
    return pd.DataFrame(
        run_sql(sql.VALID_MONTHS, data_dir),
        columns=["clinic", "date", "proportion", "period"],
    )


def proportions_by_period(months: pd.DataFrame) -> list[np.ndarray]:
    return [
        months["proportion"][months["period"] == period].to_numpy()
        for period in ("before", "after")
    ]


def assert_matches_reference_bootstrap(row, months: pd.DataFrame) -> None:
    rng = np.random.default_rng(13)
    before, after = (
        rng.choice(sample, (10_000, len(sample))).mean(axis=1)
        for sample in proportions_by_period(months)
    )
    bounds = np.quantile(after - before, [0.01, 0.045, 0.955, 0.99])
    assert row["mean_diff"] == pytest.approx(
        np.diff([sample.mean() for sample in proportions_by_period(months)])[0]
    )
    assert bounds[0] - 1e-12 <= row["ci_low"] <= bounds[1] + 1e-12
    assert bounds[2] - 1e-12 <= row["ci_high"] <= bounds[3] + 1e-12


def test_pooled_interval_matches_reference_bootstrap(spark, data_dir, usable):
    (row,) = queries.study_run(spark, data_dir).collect()
    assert_same_rows([row[:5]], run_sql(sql.POOLED_EFFECT, data_dir))
    assert_matches_reference_bootstrap(row, usable)


def test_per_clinic_intervals_match_reference_bootstrap(spark, data_dir, usable):
    months_by_clinic = {
        name: months
        for name, months in usable.groupby("clinic")
        if months["period"].nunique() == 2
    }
    rows = queries.interval_per_clinic(spark, data_dir).collect()
    assert sorted(row["clinic"] for row in rows) == sorted(months_by_clinic)
    for row in rows:
        assert_matches_reference_bootstrap(row, months_by_clinic[row["clinic"]])


def test_bootstrap_replicates_match_observed_difference_and_standard_error(
    spark, data_dir, usable
):
    replicate_ids, differences = zip(
        *sorted(collect_rows(queries.pooled_replicates(spark, data_dir))), strict=True
    )
    before, after = proportions_by_period(usable)
    std_error = math.sqrt(before.var() / len(before) + after.var() / len(after))
    assert replicate_ids == tuple(range(3000))
    assert np.mean(differences) == pytest.approx(
        after.mean() - before.mean(), abs=0.1 * std_error
    )
    assert np.std(differences) == pytest.approx(std_error, rel=0.06)


def test_resample_has_one_row_per_valid_month(spark, data_dir, usable):
    sample_df = queries.resampled_months(spark, data_dir)
    assert_matches_sql(sample_df.drop("times_drawn"), sql.VALID_MONTHS, data_dir)
    assert (
        dict(sample_df.groupBy("period").sum("times_drawn").collect())
        == usable["period"].value_counts().to_dict()
    )


def test_difference_is_null_when_one_period_is_empty(spark):
    months_df = rates.select_valid_months(
        spark.createDataFrame(
            [(MAY, 10, 1, "a"), (JUNE, 0, 0, "a")], CLINIC_MONTHS.schema
        )
    )
    assert collect_rows(effect.pooled_interval(months_df, 20)) == [
        (1, 0, 0.1, None, None, None, None)
    ]
    assert_same_rows(effect.pooled_replicates(months_df, 2), [(0, None), (1, None)])
    assert effect.interval_per_clinic(months_df, 20).isEmpty()


def test_study_reads_csv_and_accepts_custom_cutoff(spark, tmp_path):
    (tmp_path / "months.csv").write_text(
        "date,births,deaths\n1841-01-01,100,10\n1841-02-01,50,5\n1841-03-01,50,1\n"
    )
    (tmp_path / "years.csv").write_text(
        "year,births,deaths,clinic\n1841,200,16,clinic 1\n"
    )
    paths = [str(tmp_path / name) for name in ("months.csv", "years.csv", "study")]
    job.run_study(spark, *paths, "csv", replicates=50)
    job.run_study(
        spark, *paths, "csv", cutoff=dt.date(1841, 3, 1), replicates=50, seed=7
    )

    output = OutputFolder(spark, paths[-1])
    assert_same_rows(output.read("effect"), [(2, 1, 0.1, 0.02, -0.08, -0.08, -0.08)])
    assert_same_rows(output.read("yearly_rates"), [(1841, 200, 16, "clinic 1", 0.08)])
    assert (dt.date(1841, 3, 1), 50, 1, None, 0.02, "after") in collect_rows(
        output.read("monthly_rates")
    )


def test_odds_ratio_matches_logistic_regression_with_clinic_fixed_effects(
    spark, data_dir
):
    months = (
        CLINIC_MONTHS.load(spark, data_dir)
        .dropna()
        .where("births > 0 AND deaths <= births")
        .toPandas()
    )
    months["after"] = months["date"] >= JUNE
    months = months.groupby("clinic").filter(
        lambda grp: grp["after"].nunique() == 2
        and 0 < grp["deaths"].sum() < grp["births"].sum()
    )
    design = np.column_stack(
        [months["after"], pd.get_dummies(months["clinic"])]
    ).astype(float)
    births = months["births"].to_numpy()
    deaths = months["deaths"].to_numpy()
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        risk = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (births * risk * (1 - risk)) @ design
        coefficients += np.linalg.solve(hessian, design.T @ (deaths - births * risk))

    expected = (
        months["clinic"].nunique(),
        births.sum(),
        coefficients[0],
        math.exp(coefficients[0]),
    )
    assert tuple(queries.adjusted_effect(spark, data_dir).first()) == pytest.approx(
        expected, rel=1e-10
    )


def estimate_single_clinic_effect(spark, deaths_before: int, deaths_after: int):
    rows = [
        (MAY, 10**6, deaths_before, "a"),
        (JUNE, 10**6, deaths_after, "a"),
        (JUNE, 9, 1, "after only"),
    ]
    return odds.adjusted_effect(
        spark.createDataFrame(rows, CLINIC_MONTHS.schema)
    ).first()


def test_estimate_converges_for_extreme_odds_ratio(spark):
    result = estimate_single_clinic_effect(spark, 999_999, 1)
    assert result["odds_ratio"] == pytest.approx(1 / 999_999**2, rel=1e-6, abs=0)


def test_infinite_log_odds_ratio_is_null(spark):
    assert tuple(estimate_single_clinic_effect(spark, 5, 0)) == (
        1,
        2 * 10**6,
        None,
        None,
    )
