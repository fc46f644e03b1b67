"""Entry point for cleaning, validating and writing the property sales."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans.housing import audit, cleaning
from tablecraft.scratch import write_scratch_table
from tablecraft.sources.inputs import HOUSING_SALES
from tablecraft.sources.outputs import OutputFolder, run_concurrently


class CleaningError(RuntimeError):
    """Raised when the cleaned data fails validation and is not published."""


def run_cleaning(
    spark: SparkSession, sales: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Clean the property sales and publish them as ``sales``, unless fixable defects remain."""
    raw = HOUSING_SALES.read(spark, sales, source_format)
    repaired = write_scratch_table(cleaning.repair(raw), "repaired")
    with OutputFolder(spark, output).commit() as run:
        results = run_concurrently(
            spark,
            {
                "defects": lambda: audit.count_remaining_defects(repaired),
                "stored": lambda: run.write(
                    "sales", cleaning.select_output_columns(repaired)
                ),
            },
        )
        if results["defects"]:
            raise CleaningError(f"defects remain after cleaning: {results['defects']}")
        return results["stored"]
