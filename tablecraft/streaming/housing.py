"""The cleaned property sales table, maintained incrementally from a stream of raw sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tablecraft.operators.joins import lookup_join
from tablecraft.plans.housing import cleaning
from tablecraft.scratch import checkpoint
from tablecraft.sources.incremental import (
    BATCH_NO,
    IncrementalTable,
    UnsortedKeyedTable,
)
from tablecraft.sources.inputs import HOUSING_SALES
from tablecraft.streaming.live import LiveTable

# Rows can only be duplicates if they match on these columns, regardless of any imputed address.
_TRANSACTION_KEY = [name for name in cleaning.SALE_KEY if name != "property_address"]


class CleanSales(LiveTable):
    """Cleaned sales, equivalent to running the batch cleaning on all sales received so far.

    A new sale can supersede a duplicate. It can also change the address imputed for its parcel,
    which affects which rows with a missing address are duplicates. Each batch therefore
    reprocesses and replaces its own transactions and those with a missing address on the same
    parcels. New rows are always cleaned, so only earlier rows need a join to find the affected ones.
    """

    sources = (HOUSING_SALES,)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            path, IncrementalTable(spark, f"{path}/received", ["parcel_id"])
        )
        self._clean = UnsortedKeyedTable(spark, f"{path}/clean", ["unique_id"])

    def changes(self, sales: DataFrame) -> DataFrame:
        return sales

    def refresh(self, batch_no: int) -> None:
        new_sales = self._received.newest()
        parcel_sales = self._received.changes(matching=new_sales.select("parcel_id"))
        prior_sales = checkpoint(
            parcel_sales.filter(col(BATCH_NO) < batch_no).drop(BATCH_NO)
        )
        affected_sales = _find_affected_sales(prior_sales, new_sales)
        cleaned_sales = cleaning.clean(
            new_sales.unionByName(affected_sales),
            donors=new_sales.unionByName(prior_sales),
        )
        self._clean.append(cleaned_sales, batch_no, delete=affected_sales)

    def read(self) -> DataFrame:
        return self._clean.read()


def _find_affected_sales(prior_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return prior sales that share a transaction key with a new sale or one missing an address."""
    if prior_sales.isEmpty():
        return prior_sales
    pending_sales = new_sales.unionByName(
        prior_sales.filter(isnull("property_address"))
    )
    return checkpoint(
        lookup_join(
            prior_sales,
            pending_sales.select(_TRANSACTION_KEY).distinct(),
            _TRANSACTION_KEY,
            "left_semi",
        )
    )
