"""Entity resolution for sales and parcels that do not match on an exact key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from tablecraft.functions.nulls import all_present
from tablecraft.functions.text import empty_to_null, normalize_match_key
from tablecraft.operators.cleaning import find_duplicate_key_rows
from tablecraft.operators.components import connected_components
from tablecraft.operators.joins import lookup_join
from tablecraft.operators.similarity import find_similar_pairs
from tablecraft.plans.housing import cleaning
from tablecraft.scratch import checkpoint

MAX_EDIT_DISTANCE = 2


def find_near_duplicates(
    sales: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find pairs of cleaned sales whose keys differ only in time of day or by address typos.

    The address edit distance ignores case and spaces.
    """
    block_keys = ["parcel_id", "sale_price", "legal_reference", "day"]
    dated = sales.withColumn("day", col("sale_date").cast("date")).filter(
        all_present(*block_keys)
    )
    # Exact duplicates also share a blocking key, so the few multi-row blocks can be cleaned alone.
    candidates = checkpoint(
        find_duplicate_key_rows(dated.drop("owner_address"), block_keys)
    )
    repaired = cleaning.repair(candidates, donors=sales).withColumn(
        "text", normalize_match_key("property_address")
    )
    pairs = find_similar_pairs(repaired, block_keys, "unique_id", "text", max_distance)
    return pairs.select("unique_id", "other_id", "parcel_id", "distance")


def group_parcels_by_address(sales: DataFrame) -> DataFrame:
    """Group parcels into connected components linked by shared addresses.

    Return each parcel with its group's minimum parcel ID and size. Groups with multiple parcels
    show where parcel IDs do not map one-to-one to properties.
    """
    parcel_addresses = checkpoint(
        sales.filter(isnotnull("parcel_id"))
        .select(
            "parcel_id",
            empty_to_null(normalize_match_key("property_address")).alias("address"),
        )
        .distinct()
    )

    # Linking each parcel to its address's first parcel gives the same components as all pairs.
    non_null = parcel_addresses.filter(isnotnull("address"))
    shared = (
        non_null.groupBy("address")
        .agg(F.min("parcel_id").alias("first_parcel"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    edges = lookup_join(non_null, shared, ["address"], "inner").select(
        "parcel_id", "first_parcel"
    )
    components = connected_components(edges).withColumnRenamed("node", "parcel_id")
    groups = components.groupBy("component").agg(
        F.min("parcel_id").alias("group_id"), count("*").alias("n_parcels")
    )
    return (
        parcel_addresses.select("parcel_id")
        .distinct()
        .join(lookup_join(components, groups, ["component"]), "parcel_id", "left")
        .select(
            "parcel_id",
            coalesce("group_id", "parcel_id").alias("group_id"),
            "n_parcels",
        )
        .fillna({"n_parcels": 1})
    )
