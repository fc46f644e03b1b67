"""Run the housing analyses on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.cleaning import with_copy_number
from tablecraft.plans.housing import audit, cleaning, job, market, matching, resales
from tablecraft.scratch import make_scratch_path
from tablecraft.sources.inputs import HOUSING_SALES


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales and validate them against the declared schema."""
    return HOUSING_SALES.load(spark, data_dir)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job and read its output."""
    return job.run_cleaning(
        spark, HOUSING_SALES.path_in(data_dir), make_scratch_path(spark, "housing")
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the raw sales."""
    return audit.preview(raw_sales(spark, data_dir))


def sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's timestamp and the date derived from it."""
    return derived_columns(spark, data_dir).select(
        "unique_id", "sale_date", "sale_date_converted"
    )


def without_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with a null property address."""
    return audit.filter_missing_addresses(raw_sales(spark, data_dir))


def incomplete_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales of parcels with at least one missing address."""
    return audit.find_incomplete_parcels(raw_sales(spark, data_dir))


def address_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate sales for filling each missing address."""
    return audit.find_address_fill_candidates(raw_sales(spark, data_dir))


def filled_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's address after filling, with its fill status."""
    return audit.build_address_fill_report(raw_sales(spark, data_dir))


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with the derived date and address columns added."""
    return cleaning.with_derived_columns(raw_sales(spark, data_dir))


def split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components of the raw property and owner addresses."""
    parts = [*cleaning.split_property_address(), *cleaning.split_owner_address()]
    return derived_columns(spark, data_dir).select("unique_id", *parts)


def property_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw property address with its street and city."""
    parts = cleaning.split_property_address()
    return derived_columns(spark, data_dir).select(
        "unique_id", "property_address", *parts
    )


def owner_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null owner address with its street, city and state."""
    non_null = derived_columns(spark, data_dir).dropna(subset="owner_address")
    return non_null.select(
        "unique_id", "owner_address", *cleaning.split_owner_address()
    )


def flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``sold_as_vacant`` value with its row count and normalized forms."""
    return audit.flag_spellings(raw_sales(spark, data_dir))


def strict_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's ``sold_as_vacant`` value and its strict Yes/No form."""
    strict_flag = audit.flag_as_yes_no().alias("as_yes_no")
    return raw_sales(spark, data_dir).select("unique_id", "sold_as_vacant", strict_flag)


def recoded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with abbreviated flags expanded."""
    return cleaning.recode_flags(raw_sales(spark, data_dir))


def numbered_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing addresses and number the rows within each duplicate group."""
    filled = cleaning.fill_addresses(raw_sales(spark, data_dir))
    return with_copy_number(filled, cleaning.SALE_KEY, "unique_id")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates that cleaning drops."""
    return audit.find_duplicates(raw_sales(spark, data_dir))


def repaired_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filled, recoded and deduplicated sales with their original columns."""
    return cleaning.repair(raw_sales(spark, data_dir))


def cleaning_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each defect before and after the cleaning step that fixes it."""
    return audit.run_cleaning_checks(raw_sales(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates that exact deduplication misses."""
    return matching.find_near_duplicates(raw_sales(spark, data_dir))


def property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels by shared addresses."""
    return matching.group_parcels_by_address(raw_sales(spark, data_dir))


def city_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales volume, median price and vacant share per city and year."""
    return market.summarize_city_market(cleaning.clean(raw_sales(spark, data_dir)))


def estimated_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of raw prices per year."""
    return market.estimate_price_quantiles(raw_sales(spark, data_dir))


def resale_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly repeat-sales price index."""
    return resales.compute_price_index(cleaning.clean(raw_sales(spark, data_dir)))
