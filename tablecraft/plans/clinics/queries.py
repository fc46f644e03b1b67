"""Run the clinic analyses against a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans.clinics import effect, job, odds, rates
from tablecraft.scratch import make_scratch_path
from tablecraft.sources.inputs import CLINIC_MONTHS, CLINIC_YEARS


def _load_valid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.select_valid_months(CLINIC_MONTHS.load(spark, data_dir))


def study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return the intervention effect with its 95% confidence interval."""
    input_paths = CLINIC_MONTHS.path_in(data_dir), CLINIC_YEARS.path_in(data_dir)
    return job.run_study(spark, *input_paths, make_scratch_path(spark, "clinics"))


def yearly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per birth for each clinic and year."""
    return rates.with_proportion(CLINIC_YEARS.load(spark, data_dir))


def side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yearly death rates of the two default clinics."""
    return rates.compare_two_clinics(CLINIC_YEARS.load(spark, data_dir))


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per birth for each clinic and month."""
    return rates.with_proportion(CLINIC_MONTHS.load(spark, data_dir))


def before_and_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly death rates labelled as before or after the intervention."""
    return rates.before_and_after(CLINIC_MONTHS.load(spark, data_dir))


def rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each clinic's yearly death rate with the pooled rate of all other clinics."""
    return rates.rate_comparison(CLINIC_YEARS.load(spark, data_dir))


def pooled_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the mean monthly death rate across all clinics."""
    return effect.compute_mean_difference(_load_valid_months(spark, data_dir))


def effect_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the mean monthly death rate for each clinic."""
    return effect.effect_per_clinic(_load_valid_months(spark, data_dir))


def resampled_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw one bootstrap sample of months, stratified by period."""
    return effect.resampled_months(_load_valid_months(spark, data_dir))


def pooled_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bootstrap distribution of the mean difference across all clinics."""
    return effect.pooled_replicates(_load_valid_months(spark, data_dir))


def interval_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each clinic's mean difference."""
    return effect.interval_per_clinic(_load_valid_months(spark, data_dir))


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the month each clinic's death rate changed, without using the intervention date."""
    return effect.detect_change_points(_load_valid_months(spark, data_dir))


def adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the intervention odds ratio, adjusted for each clinic's baseline risk."""
    return odds.adjusted_effect(CLINIC_MONTHS.load(spark, data_dir))
