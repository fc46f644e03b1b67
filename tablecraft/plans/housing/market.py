"""Sales volume and price statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, year

from tablecraft.functions.nulls import all_present
from tablecraft.functions.numbers import nan_to_null, safe_divide
from tablecraft.operators.ordering import SUMMARY_QUANTILES, exact_quantiles
from tablecraft.scratch import checkpoint

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def summarize_city_market(clean_sales: DataFrame) -> DataFrame:
    """Compute the sale count, total and median price, and vacant share per city and year."""
    group_keys = ["city", "sale_year"]
    prices = checkpoint(
        clean_sales.filter(all_present("city", "sale_date_converted"))
        .groupBy(
            "city",
            year("sale_date_converted").alias("sale_year"),
            nan_to_null("sale_price").alias("price"),
        )
        .agg(
            count("*").alias("sales"),
            count_if(col("sold_as_vacant") == "Yes").alias("vacant"),
        )
    )
    volumes = prices.groupBy(group_keys).agg(
        F.sum("sales").alias("n_sales"),
        F.sum(col("price") * col("sales")).alias("total_price"),
        safe_divide(F.sum("vacant"), F.sum("sales")).alias("vacant_share"),
    )
    medians = exact_quantiles(
        prices, "price", {"median_price": 0.5}, by=group_keys, copies="sales"
    )
    return volumes.join(medians, group_keys, "left").select(
        *group_keys, "n_sales", "total_price", "median_price", "vacant_share"
    )


def estimate_price_quantiles(
    sales: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute approximate quantiles of raw prices per year, to spot outliers before cleaning."""
    prices = sales.select(
        year("sale_date").alias("sale_year"), nan_to_null("sale_price").alias("price")
    )
    estimates = percentile_approx("price", list(SUMMARY_QUANTILES.values()), accuracy)
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(SUMMARY_QUANTILES)
    ]
    return prices.dropna().groupBy("sale_year").agg(count("*").alias("n"), *quantiles)
