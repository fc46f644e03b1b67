"""Film queries that run against a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import correlation, profiling, regression
from tablecraft.operators.aggregates import numeric_columns, sum_numeric_by
from tablecraft.operators.categories import encode_categories
from tablecraft.plans.films import cleaning, job, study
from tablecraft.scratch import checkpoint, make_scratch_path
from tablecraft.sources.inputs import FILMS


def _load_clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(FILMS.load(spark, data_dir))


def study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis job and return the strongly correlated feature pairs."""
    return job.run_study(
        spark, FILMS.path_in(data_dir), make_scratch_path(spark, "films")
    )


def exported_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw films as CSV and load them back."""
    return job.export_csv(
        spark, FILMS.path_in(data_dir), make_scratch_path(spark, "export")
    )


def clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and read its output."""
    return job.run_cleaning(
        spark, FILMS.path_in(data_dir), make_scratch_path(spark, "films")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each column in the raw table."""
    return profiling.null_profile(FILMS.load(spark, data_dir))


def year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize differences between the ``year`` column and the year in ``released``."""
    return cleaning.audit_release_years(FILMS.load(spark, data_dir))


def top_grossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-grossing films."""
    return study.top_grossing(_load_clean_films(spark, data_dir))


def totals_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films and sum every numeric column per company."""
    return sum_numeric_by(
        _load_clean_films(spark, data_dir), "company", count="n_films"
    )


def budget_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of gross on budget."""
    return regression.fit_least_squares(
        _load_clean_films(spark, data_dir), "budget", "gross"
    )


def budget_vs_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's budget, gross and least-squares fitted gross."""
    return study.budget_vs_gross(_load_clean_films(spark, data_dir))


def fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% bootstrap confidence band for the regression of gross on budget."""
    return study.fit_confidence_band(_load_clean_films(spark, data_dir))


def robust_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression of gross on budget to limit the influence of outliers."""
    return regression.fit_huber(_load_clean_films(spark, data_dir), "budget", "gross")


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of budget and gross."""
    return study.compute_scatter_density(_load_clean_films(spark, data_dir))


def numeric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return study.numeric_correlation(_load_clean_films(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the numeric columns, suitable for a heatmap."""
    films = _load_clean_films(spark, data_dir)
    return correlation.pairs_to_matrix(
        correlation.correlation_pairs(films), numeric_columns(films)
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned films with every string column label-encoded."""
    return encode_categories(checkpoint(_load_clean_films(spark, data_dir)))


def encoded_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode string columns and return all pairwise correlations in ascending order."""
    return study.encoded_correlation(checkpoint(_load_clean_films(spark, data_dir)))


def strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ``encoded_correlation`` to strongly correlated pairs without writing job outputs."""
    return study.filter_strong_correlations(encoded_correlation(spark, data_dir))


def gross_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance in gross explained by each feature."""
    return study.compute_explained_variance(_load_clean_films(spark, data_dir))


def gross_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the gross revenue model on earlier films and return predictions for later ones."""
    return job.run_gross_model(
        spark, FILMS.path_in(data_dir), make_scratch_path(spark, "model")
    )
