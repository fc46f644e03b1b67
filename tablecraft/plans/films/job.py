"""Job entry points to export, clean and analyze film data and train the gross revenue model."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.profiling import null_profile
from tablecraft.operators.reshaping import create_single_row_df
from tablecraft.plans.films import cleaning, model, study
from tablecraft.sources.csv_files import write_csv
from tablecraft.sources.inputs import FILMS
from tablecraft.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)


def export_csv(
    spark: SparkSession, films: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Write the raw films to the ``films`` CSV dataset and read it back."""
    raw = FILMS.read(spark, films, source_format)
    with OutputFolder(spark, output).commit() as run:
        write_csv(raw, run.location("films"))
    return FILMS.read(spark, run.location("films"), "csv")


def run_cleaning(
    spark: SparkSession, films: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Write the cleaned ``films`` and the ``row_counts`` before and after deduplication."""
    raw = FILMS.read(spark, films, source_format)
    with OutputFolder(spark, output).commit() as run:
        cleaned = run.write("films", cleaning.clean(raw))
        run.write("row_counts", _count_rows(raw, cleaned))
        return cleaned


def run_study(
    spark: SparkSession,
    films: str,
    output: str,
    source_format: str = "parquet",
    threshold: float = study.STRONG_CORRELATION,
) -> DataFrame:
    """Write the profiling, cleaning and correlation results; return strongly correlated pairs."""
    raw = FILMS.read(spark, films, source_format)
    with OutputFolder(spark, output).commit() as run:
        cleaned = run.write("films", cleaning.clean(raw))
        results = run.write_all(
            {
                "encoded_correlation": partial(study.encoded_correlation, cleaned),
                "numeric_correlation": partial(study.numeric_correlation, cleaned),
                "budget_vs_gross": partial(study.budget_vs_gross, cleaned),
                "top_grossing": partial(study.top_grossing, cleaned),
                "null_profile": partial(null_profile, raw),
                "row_counts": partial(_count_rows, raw, cleaned),
            }
        )
        strong_correlations = study.filter_strong_correlations(
            results["encoded_correlation"], threshold
        )
        run.write("strong_pairs", strong_correlations)
    return strong_correlations


def _count_rows(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    n_before, n_after = raw.count(), cleaned.count()
    logger.info(
        "films: %d rows before and %d after removing repeats", n_before, n_after
    )
    return create_single_row_df(
        raw.sparkSession, "n_before bigint, n_after bigint", n_before, n_after
    )


def run_gross_model(
    spark: SparkSession, films: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Train the model and write test set ``predictions`` and model and baseline ``errors``."""
    forecast = model.forecast_gross(
        cleaning.clean(FILMS.read(spark, films, source_format))
    )
    with OutputFolder(spark, output).commit() as run:
        results = run.write_all(
            {
                "predictions": lambda: forecast.predictions,
                "errors": lambda: forecast.errors,
            }
        )
    logger.info("test error of log gross: %s", results["errors"].first().asDict())
    return results["predictions"]
