import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tablecraft.plans.films import cleaning, job, model, queries, sql, study
from tablecraft.sources.inputs import FILMS
from tablecraft.sources.outputs import OutputFolder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    named_params,
    collect_rows,
    run_sql,
)

REFERENCE_SQL = {
    queries.study_run: sql.STRONG_PAIRS,
    queries.exported_films: sql.EXPORTED_FILMS,
    queries.clean_films: sql.CLEAN_FILMS,
    queries.null_profile: sql.NULL_PROFILE,
    queries.year_audit: sql.YEAR_AUDIT,
    queries.top_grossing: sql.TOP_GROSSING,
    queries.totals_by_company: sql.TOTALS_BY_COMPANY,
    queries.budget_line: sql.BUDGET_REGRESSION,
    queries.budget_vs_gross: sql.BUDGET_VS_GROSS,
    queries.scatter_density: sql.SCATTER_DENSITY,
    queries.numeric_correlation: sql.NUMERIC_CORRELATION,
    queries.correlation_matrix: sql.CORRELATION_MATRIX,
    queries.category_codes: sql.CATEGORY_CODES,
    queries.encoded_correlation: sql.ENCODED_CORRELATION,
    queries.strong_pairs: sql.STRONG_PAIRS,
    queries.gross_factors: sql.GROSS_FACTORS,
}


@pytest.mark.parametrize(("query", "statement"), named_params(REFERENCE_SQL))
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_incomplete_release_dates_are_split_by_position(spark):
    df = spark.createDataFrame(
        [("May 4, 1999 (New X)",), ("1999 (Peru)",), ("May  4,",)], "released string"
    )
    split_df = df.withColumns(cleaning.split_release_date()).drop("released")
    assert collect_rows(split_df) == [
        ("1999", "May", "4,"),
        (None, "1999", "(Peru)"),
        ("4,", "May", ""),
    ]


def test_correlations_are_sorted_with_nulls_last(spark):
    films_df = spark.createDataFrame(
        [(1, 3, 5), (2, 2, 5), (3, 1, 5)], "up int, down int, flat int"
    )
    corr_df = study.numeric_correlation(films_df)
    assert [row["corr"] for row in corr_df.collect()] == pytest.approx(
        [-1, -1, 1, 1] + [None] * 5
    )
    assert_same_rows(
        study.filter_strong_correlations(corr_df),
        [("up", "up", 1.0), ("down", "down", 1.0)],
    )


def test_bin_edges_are_exact_across_full_bigint_range(spark):
    low, high = -(2**63), 2**63 - 2
    films_df = spark.createDataFrame(
        [(budget, 5) for budget in (low, -2, -1, high)], "budget bigint, gross bigint"
    )
    assert_same_rows(
        study.compute_scatter_density(films_df),
        [(0, 0, 1), (24, 0, 1), (25, 0, 1), (49, 0, 1)],
    )


def test_study_reads_csv_and_writes_all_outputs(spark, awkward_dir, tmp_path):
    export = OutputFolder(spark, f"{tmp_path}/export")
    output = OutputFolder(spark, f"{tmp_path}/study")
    raw_df = job.export_csv(spark, FILMS.path_in(awkward_dir), export.path)
    job.run_study(
        spark, export.latest().location("films"), output.path, source_format="csv"
    )

    cleaned_df = cleaning.clean(raw_df)
    assert_same_rows(output.read("films"), cleaned_df)
    assert_same_rows(output.read("budget_vs_gross"), study.budget_vs_gross(cleaned_df))
    assert collect_rows(output.read("row_counts")) == [
        (raw_df.count(), cleaned_df.count())
    ]
    expected_counts = {
        "null_profile": 15,
        "top_grossing": 25,
        "numeric_correlation": 25,
        "encoded_correlation": 289,
    }
    assert {
        name: output.read(name).count() for name in expected_counts
    } == expected_counts


def test_confidence_band_contains_fitted_line_across_budget_range(spark, data_dir):
    _, budget, gross = zip(*run_sql(sql.BUDGET_POINTS, data_dir), strict=True)
    band = queries.fit_band(spark, data_dir).orderBy("grid_no").toPandas()
    assert band["budget"].tolist() == pytest.approx(
        np.linspace(min(budget), max(budget), 100)
    )
    assert band["fitted_gross"].tolist() == pytest.approx(
        np.polyval(np.polyfit(budget, gross, 1), band["budget"])
    )
    assert band["fitted_gross"].between(band["band_low"], band["band_high"]).all()


def test_robust_regression_matches_iteratively_reweighted_least_squares(
    spark, data_dir
):
    x, y = np.array(
        [row[1:] for row in run_sql(sql.BUDGET_POINTS, data_dir)], dtype=float
    ).T
    coefs = np.polyfit(x, y, 1)
    delta = 2 * np.median(np.abs(y - np.polyval(coefs, x)))
    for _ in range(500):
        coefs = np.polyfit(
            x, y, 1, w=np.maximum(np.abs(y - np.polyval(coefs, x)), delta) ** -0.5
        )
    assert tuple(queries.robust_line(spark, data_dir).first()) == pytest.approx(
        (len(x), delta, *coefs), rel=1e-8
    )


def test_gross_model_beats_baseline_without_label_leakage(spark, sample_dir, tmp_path):
    predictions_df = job.run_gross_model(
        spark, FILMS.path_in(sample_dir), str(tmp_path)
    )
    metrics = OutputFolder(spark, str(tmp_path)).read("errors").first()
    errors = [
        row["predicted_log_gross"] - math.log(row["gross"])
        for row in predictions_df.collect()
    ]
    assert (len(errors), np.sqrt(np.mean(np.square(errors)))) == pytest.approx(
        (metrics["n_test"], metrics["model_rmse"])
    )
    assert metrics["model_rmse"] <= 0.7 * metrics["baseline_rmse"]

    is_test = col("released_year").rlike("^20(1[2-9]|[2-9][0-9])$")
    masked_df = cleaning.clean(FILMS.load(spark, sample_dir)).withColumn(
        "gross", when(is_test & (col("gross") > 0), 1).otherwise(col("gross"))
    )
    assert_same_rows(
        model.forecast_gross(masked_df).predictions.drop("gross"),
        predictions_df.drop("gross"),
    )


@pytest.mark.parametrize("n_training", [0, 1, 2, 50])
def test_predictions_are_finite_unless_training_set_is_empty(
    spark, awkward_dir, n_training
):
    films_df = cleaning.clean(FILMS.load(spark, awkward_dir)).where("gross > 0")
    is_test = col("released_year").eqNullSafe("2015")
    subset_df = films_df.where(is_test).unionByName(
        films_df.where(~is_test).limit(n_training)
    )
    predictions = [
        row["predicted_log_gross"]
        for row in model.forecast_gross(subset_df).predictions.collect()
    ]
    assert predictions
    assert all(
        math.isfinite(value) if n_training else value is None for value in predictions
    )


@pytest.mark.parametrize(
    ("query", "column"),
    named_params(
        {
            queries.study_run: "corr",
            queries.encoded_correlation: "corr",
            queries.totals_by_company: "company",
        }
    ),
)
def test_reports_are_in_ascending_order_with_nulls_last(
    spark, awkward_dir, query, column
):
    values = [row[column] for row in query(spark, awkward_dir).collect()]
    assert len(set(values)) > 1
    assert values == sorted(values, key=lambda value: (value is None, value))
