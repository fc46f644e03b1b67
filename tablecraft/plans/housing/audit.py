"""Data quality reports for manually reviewing the changes made by cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from tablecraft.functions.text import recode
from tablecraft.operators.aggregates import total
from tablecraft.operators.cleaning import surplus_copies
from tablecraft.operators.joins import broadcast_if_small, lookup_join, salted_join
from tablecraft.operators.reshaping import union_by_name
from tablecraft.plans.housing import cleaning
from tablecraft.plans.housing.cleaning import FLAG_MAPPING, SALE_KEY
from tablecraft.scratch import checkpoint

PREVIEW_ROWS = 100


def preview(sales: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the sales with the lowest IDs as a deterministic preview."""
    return sales.orderBy("unique_id").limit(count)


def filter_missing_addresses(sales: DataFrame) -> DataFrame:
    """Return the sales whose property address is null."""
    return sales.filter(isnull("property_address"))


def find_incomplete_parcels(sales: DataFrame) -> DataFrame:
    """Return all sales of parcels that have at least one sale with a null address."""
    parcels = filter_missing_addresses(sales).select("parcel_id").dropna().distinct()
    return lookup_join(
        sales, broadcast_if_small(checkpoint(parcels)), ["parcel_id"], "left_semi"
    )


def find_address_fill_candidates(sales: DataFrame) -> DataFrame:
    """Pair each sale missing an address with the ID and address of every other sale of its parcel.

    This report is inherently pairwise; the address fill itself does not generate pairs.
    """
    parcel_sales = checkpoint(
        find_incomplete_parcels(
            sales.select("parcel_id", "unique_id", "property_address")
        )
    )
    missing_addresses = filter_missing_addresses(parcel_sales).select(
        "parcel_id", "unique_id"
    )
    donors = parcel_sales.select(
        "parcel_id",
        col("unique_id").alias("donor_id"),
        col("property_address").alias("property_address_fixed"),
    )
    return (
        salted_join(missing_addresses, donors, ["parcel_id"])
        .filter(col("unique_id") != col("donor_id"))
        .select("unique_id", "donor_id", "parcel_id", "property_address_fixed")
    )


def build_address_fill_report(sales: DataFrame) -> DataFrame:
    """Return each sale's address after filling, with its status: given, filled or missing."""
    status = (
        when(col("given"), "given")
        .when(isnotnull("property_address"), "filled")
        .otherwise("missing")
    )
    filled = cleaning.fill_addresses(
        sales.withColumn("given", isnotnull("property_address"))
    )
    return filled.select(
        "unique_id", "parcel_id", "property_address", status.alias("address_status")
    )


def flag_as_yes_no() -> Column:
    """Map ``sold_as_vacant`` to ``Yes`` for ``Y`` or ``Yes``, and to ``No`` for anything else."""
    return when(recode("sold_as_vacant", FLAG_MAPPING) == "Yes", "Yes").otherwise("No")


def flag_spellings(sales: DataFrame) -> DataFrame:
    """Count rows per ``sold_as_vacant`` value and add its strict Yes/No and recoded forms."""
    value_counts = sales.groupBy("sold_as_vacant").agg(F.count("*").alias("n_rows"))
    return value_counts.withColumns(
        {
            "as_yes_no": flag_as_yes_no(),
            "recoded": recode("sold_as_vacant", FLAG_MAPPING),
        }
    )


def find_duplicates(sales: DataFrame) -> DataFrame:
    """Return the duplicates that cleaning drops, each with the ID of the retained row."""
    filled = checkpoint(cleaning.fill_addresses(sales.select("unique_id", *SALE_KEY)))
    duplicates = surplus_copies(filled, SALE_KEY, "unique_id")
    return duplicates.select("unique_id", "kept_id", "copy_no", *SALE_KEY)


def run_cleaning_checks(sales: DataFrame) -> DataFrame:
    """Count each defect before and after the cleaning step that fixes it."""
    recoded = checkpoint(
        cleaning.recode_flags(cleaning.fill_addresses(sales.drop("owner_address")))
    )
    before = [
        sales.agg(
            _count_null_addresses(),
            _count_abbreviated_flags(),
            F.count("*").alias("rows"),
        ),
        _count_duplicates(recoded).drop("rows"),
    ]
    after = [
        recoded.agg(_count_null_addresses(), _count_abbreviated_flags()),
        _count_duplicates(cleaning.remove_copies(recoded)),
    ]
    metrics = union_by_name(
        counts.unpivot([], None, "check_name", value_column)
        for value_column, count_dfs in {"n_before": before, "n_after": after}.items()
        for counts in count_dfs
    )
    return metrics.groupBy("check_name").agg(total("n_before"), total("n_after"))


def count_remaining_defects(repaired: DataFrame) -> dict[str, int]:
    """Return nonzero counts of defects that cleaning should have fixed; empty if none remain."""
    sale_counts = repaired.groupBy(SALE_KEY).agg(
        _count_null_addresses(),
        _count_abbreviated_flags(),
        (F.count("*") - 1).alias("surplus_copies"),
    )
    has_donor = isnotnull("parcel_id") & (F.count("property_address") > 0)
    parcel_counts = sale_counts.groupBy("parcel_id").agg(
        when(has_donor, F.sum("null_address")).alias("fillable_address"),
        total("short_flag"),
        total("surplus_copies"),
    )
    totals = parcel_counts.agg(*map(total, parcel_counts.columns[1:])).first()
    return {defect: n for defect, n in totals.asDict().items() if n}


def _count_null_addresses() -> Column:
    return count_if(isnull("property_address")).alias("null_address")


def _count_abbreviated_flags() -> Column:
    return count_if(col("sold_as_vacant").isin(*FLAG_MAPPING)).alias("short_flag")


def _count_duplicates(sales: DataFrame) -> DataFrame:
    """Return one row with the row count (``rows``) and duplicate count (``surplus_copies``)."""
    key_counts = sales.groupBy(SALE_KEY).agg(F.count("*").alias("rows"))
    return key_counts.withColumn("surplus_copies", col("rows") - 1).agg(
        total("rows"), total("surplus_copies")
    )
