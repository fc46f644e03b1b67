"""Sales queries that run against a data folder with default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, xxhash64

from tablecraft.operators.baskets import Baskets
from tablecraft.plans.sales import advertising, cleaning, job, reports, together
from tablecraft.scratch import make_scratch_path
from tablecraft.sources.inputs import ORDER_CSV_LINES, ORDER_LINES
from tablecraft.sources.outputs import OutputFolder


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_lines(ORDER_LINES.load(spark, data_dir))


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return together.build_order_baskets(_lines(spark, data_dir))


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sales job on the store files and return its reports in long format."""
    source = ORDER_CSV_LINES.path_in(data_dir)
    return job.run_reports(spark, source, make_scratch_path(spark, "sales"), "parquet")


def merged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the store files into one CSV dataset and read it back."""
    source = ORDER_CSV_LINES.path_in(data_dir)
    return job.merge_files(spark, source, make_scratch_path(spark, "merge"), "parquet")


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that the merge quarantines, with the reason for each."""
    return job.read_order_files(
        spark, ORDER_CSV_LINES.path_in(data_dir), "parquet"
    ).set_aside()


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities, prices, dates and addresses that fail to parse during cleaning."""
    return cleaning.find_unparsed_values(ORDER_LINES.load(spark, data_dir))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to reveal schema drift and malformed numbers."""
    source = ORDER_CSV_LINES.path_in(data_dir)
    return job.read_order_files(spark, source, "parquet").column_types()


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with at least one missing field."""
    return cleaning.incomplete_rows(ORDER_LINES.load(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and read its output."""
    return job.run_cleaning(
        spark, ORDER_LINES.path_in(data_dir), make_scratch_path(spark, "sales")
    )


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into a new sales table in two batches and return the load ledger."""
    raw_df = ORDER_LINES.load(spark, data_dir)
    output_folder = OutputFolder(spark, make_scratch_path(spark, "sales"))
    is_first_batch = xxhash64("source_file") < 0
    job.ingest_batch(raw_df.filter(is_first_batch), output_folder)
    return job.ingest_batch(raw_df.filter(~is_first_batch), output_folder)


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue by month number, combining the same month across years."""
    return reports.sum_amounts_by(_lines(spark, data_dir), "month")


def by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue by city."""
    return reports.sum_amounts_by(_lines(spark, data_dir), "city")


def by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by hour of day."""
    return reports.count_lines_by_hour(_lines(spark, data_dir))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold and by revenue."""
    return reports.rank_products(_lines(spark, data_dir))


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per product, sorted by units descending."""
    products_df = reports.sum_amounts_by(_lines(spark, data_dir), "product")
    return products_df.orderBy(desc("quantity_ordered"), "product")


def best_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per product, sorted by revenue descending."""
    products_df = reports.sum_amounts_by(_lines(spark, data_dir), "product")
    return products_df.orderBy(desc("revenue"), "product")


def price_vs_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and mean price per product."""
    return reports.price_vs_quantity(_lines(spark, data_dir))


def price_quantity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between mean product price and units sold."""
    return reports.compute_price_quantity_correlation(_lines(spark, data_dir))


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per product."""
    return price_vs_quantity(spark, data_dir).drop("quantity_ordered")


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value quantiles per month."""
    return reports.compute_order_value_quantiles(_lines(spark, data_dir))


def estimated_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and address counts per city and month."""
    return reports.estimate_distinct_buyers(_lines(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours for each city."""
    return advertising.find_peak_hours(_lines(spark, data_dir))


def city_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into three clusters by their hourly order distribution."""
    return advertising.cluster_cities(_lines(spark, data_dir))


def product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product list of each multi-line order."""
    return together.product_lists(_load_baskets(spark, data_dir))


def lines_with_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of multi-line orders, each with its order's product list."""
    return together.lines_with_product_list(_load_baskets(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product pairs within orders, with each pair ordered by line position."""
    return _load_baskets(spark, data_dir).combination_counts(2)


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten product pairs most often bought together."""
    return _load_baskets(spark, data_dir).top_combinations(2, together.TOP_COMBINATIONS)


def top_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten product triples most often bought together."""
    return _load_baskets(spark, data_dir).top_combinations(3, together.TOP_COMBINATIONS)


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product pairs using a bounded number of counters."""
    return together.find_frequent_pairs(_load_baskets(spark, data_dir))


def pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for product pairs."""
    return together.compute_pair_affinity(_load_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products."""
    return together.find_frequent_itemsets(_load_baskets(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product recommendations for each buyer."""
    lines_path = ORDER_LINES.path_in(data_dir)
    return job.run_recommendations(
        spark, lines_path, make_scratch_path(spark, "offers")
    )
