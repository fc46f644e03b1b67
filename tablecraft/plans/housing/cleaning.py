"""Clean raw property sales into one row per sale, with addresses split into components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from tablecraft.functions.text import (
    substring_after,
    substring_before,
    split_part_from_end,
    recode,
)
from tablecraft.operators.cleaning import fill_nulls_from_group, keep_first

# Deduplication key: rows that match on these columns record the same sale.
SALE_KEY = [
    "parcel_id",
    "property_address",
    "sale_price",
    "sale_date",
    "legal_reference",
]

# Maps abbreviated sold_as_vacant values to their full form.
FLAG_MAPPING = {"Y": "Yes", "N": "No"}


def fill_addresses(sales: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Fill null property addresses with the minimum known address for the same parcel."""
    return fill_nulls_from_group(sales, "parcel_id", "property_address", donors)


def recode_flags(sales: DataFrame) -> DataFrame:
    """Expand abbreviated ``sold_as_vacant`` values, leaving other values and nulls unchanged."""
    return sales.withColumn("sold_as_vacant", recode("sold_as_vacant", FLAG_MAPPING))


def remove_copies(sales: DataFrame) -> DataFrame:
    """Deduplicate on ``SALE_KEY``, keeping the row with the lowest ID."""
    return keep_first(sales, SALE_KEY, "unique_id")


def repair(sales: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Fill addresses, recode flags and deduplicate.

    Deduplication runs last because a duplicate may be missing the original row's address.
    """
    return remove_copies(recode_flags(fill_addresses(sales, donors)))


def split_property_address() -> dict[str, Column]:
    """Split into street and city at the first comma; with no comma, the whole value is street."""
    return {
        "address": trim(substring_before("property_address", ",")),
        "city": trim(substring_after("property_address", ",")),
    }


def split_owner_address() -> dict[str, Column]:
    """Split into street, city and state from the right, so a care-of prefix cannot shift them."""
    positions = {"address_owner": 3, "city_owner": 2, "state_owner": 1}
    return {
        name: trim(split_part_from_end("owner_address", ",", position))
        for name, position in positions.items()
    }


def with_derived_columns(sales: DataFrame) -> DataFrame:
    """Add the sale date and the property and owner address components."""
    date_column = {"sale_date_converted": col("sale_date").cast("date")}
    return sales.withColumns(
        date_column | split_property_address() | split_owner_address()
    )


def select_output_columns(repaired: DataFrame) -> DataFrame:
    """Replace the sale timestamp and both addresses with their derived columns."""
    return with_derived_columns(repaired).drop(
        "sale_date", "property_address", "owner_address"
    )


def clean(sales: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Run all cleaning steps, filling addresses from ``donors`` if given, else from ``sales``."""
    return select_output_columns(repair(sales, donors))
