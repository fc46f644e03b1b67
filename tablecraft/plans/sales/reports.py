"""Aggregate reports on parsed order lines. Lines with a null grouping key are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from tablecraft.functions.statistics import pearson_corr
from tablecraft.operators.aggregates import select_complete_rows, total, safe_bigint_sum
from tablecraft.operators.ordering import (
    SUMMARY_QUANTILES,
    exact_quantiles,
    sort_rows,
    with_ranks,
)
from tablecraft.scratch import checkpoint

AMOUNT_COLUMNS = ["quantity_ordered", "revenue"]

# 2 ** 13 registers per HyperLogLog sketch give a standard error of about 1.1%.
SKETCH_PRECISION = 13

# Mean prices within this relative tolerance differ only by floating-point error in their sums.
_PRICE_TOLERANCE = 1e-9


def sum_amounts() -> list[Column]:
    """Return the sum expressions for ``AMOUNT_COLUMNS``."""
    return [safe_bigint_sum("quantity_ordered"), total("revenue")]


def totals_by(lines: DataFrame, key: str) -> DataFrame:
    """Return units, revenue and ``n`` (count of lines with an order ID) per key, sorted by key."""
    return (
        select_complete_rows(lines, [key], ["order_id", *AMOUNT_COLUMNS])
        .groupBy(key)
        .agg(count("order_id").alias("n"), *sum_amounts())
        .orderBy(key)
    )


def sum_amounts_by(lines: DataFrame, key: str) -> DataFrame:
    """Sum units and revenue per key, sorted by key."""
    valid_df = select_complete_rows(lines, [key], AMOUNT_COLUMNS)
    return valid_df.groupBy(key).agg(*sum_amounts()).orderBy(key)


def count_lines_by_hour(lines: DataFrame) -> DataFrame:
    """Count each field's non-null values by hour of day. Counts lines, not distinct orders."""
    fields = ["product", "quantity_ordered", "price_each", "purchase_address"]
    counts = [count(field).alias(f"n_{field}") for field in fields]
    return (
        select_complete_rows(lines, ["hour"], ["order_id", *fields])
        .groupBy("hour")
        .agg(count("order_id").alias("n_lines"), *counts)
        .orderBy("hour")
    )


def price_vs_quantity(lines: DataFrame) -> DataFrame:
    """Return units sold and mean price per product, weighting all lines equally in the mean."""
    return (
        lines.filter(isnotnull("product"))
        .groupBy("product")
        .agg(safe_bigint_sum("quantity_ordered"), avg("price_each").alias("mean_price"))
        .orderBy("product")
    )


def compute_price_quantity_correlation(lines: DataFrame) -> DataFrame:
    """Compute Pearson's r between mean price and units sold, weighting priced products equally."""
    price_range = F.max("mean_price") - F.min("mean_price")
    prices_vary = price_range > _PRICE_TOLERANCE * F.max(F.abs("mean_price"))
    corr = when(prices_vary, pearson_corr("mean_price", "quantity_ordered"))
    products_df = price_vs_quantity(lines).filter(isnotnull("mean_price"))
    return products_df.agg(count("*").alias("n_products"), corr.alias("corr"))


def rank_products(lines: DataFrame) -> DataFrame:
    """Rank products by units sold and by revenue rounded to the nearest cent."""
    products_df = (
        lines.filter(isnotnull("product")).groupBy("product").agg(*sum_amounts())
    )
    measures = {
        "quantity_rank": col("quantity_ordered"),
        "revenue_rank": F.round("revenue", 2),
    }
    return sort_rows(with_ranks(products_df, measures), "quantity_rank")


def compute_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Compute the order count and exact order value quantiles per month."""
    # Checkpoint the sums before using them as sort keys: a sum recomputed after executor loss can
    # differ in its last bit and be shuffled to a different partition.
    order_values_df = checkpoint(
        select_complete_rows(lines, ["month", "order_id", "revenue"])
        .groupBy("month", "order_id")
        .agg(F.sum("revenue").alias("value"))
        .drop("order_id")
    )
    quantiles_df = exact_quantiles(
        order_values_df, "value", SUMMARY_QUANTILES, by=["month"]
    )
    return quantiles_df.withColumnRenamed("n", "n_orders")


def estimate_distinct_buyers(
    lines: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count lines and estimate distinct orders and addresses per city and month, and per city.

    City subtotals have a null month and are merged from the monthly HLL sketches in the same pass.
    """
    columns_by_metric = {"n_orders": "order_id", "n_addresses": "purchase_address"}

    def build_sketch(column: str) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), precision)

    def estimate_cardinality(metric: str) -> Column:
        # Union the sketch with itself: only a merged sketch's estimate is independent of row order.
        merged_sketch = hll_union_agg(metric)
        return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)).alias(
            metric
        )

    monthly_df = (
        select_complete_rows(lines, ["city", "month"], list(columns_by_metric.values()))
        .groupBy("city", "month")
        .agg(
            count("*").alias("n_lines"),
            *(
                build_sketch(column).alias(metric)
                for metric, column in columns_by_metric.items()
            ),
        )
    )
    city_month_rollup = monthly_df.groupingSets(
        [["city", "month"], ["city"]], "city", "month"
    )
    return city_month_rollup.agg(
        total("n_lines"), *map(estimate_cardinality, columns_by_metric)
    )
