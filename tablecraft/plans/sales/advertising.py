"""Analyze hourly order patterns by city to guide ad scheduling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    isnotnull,
    row_number,
    transform,
)

from tablecraft.operators.aggregates import select_complete_rows
from tablecraft.operators.clustering import with_clusters
from tablecraft.operators.ordering import top_n_rows

PEAK_HOURS = 3
NUM_CLUSTERS = 3
MIN_LINES_FOR_PROFILE = 50
SEED = 42

_HOURS = range(24)


def find_peak_hours(lines: DataFrame, count: int = PEAK_HOURS) -> DataFrame:
    """Return each city's peak hours and their share of its order lines; earlier hours win ties."""
    hourly_counts = (
        select_complete_rows(lines.filter(isnotnull("order_id")), ["city", "hour"])
        .groupBy("city", "hour")
        .agg(F.count("*").alias("n_lines"))
    )
    # After aggregation, each window partition has at most 24 rows.
    city_window = Window.partitionBy("city")
    return hourly_counts.select(
        "city",
        row_number().over(city_window.orderBy(desc("n_lines"), "hour")).alias("rank"),
        "hour",
        "n_lines",
        (col("n_lines") / F.sum("n_lines").over(city_window)).alias("share"),
    ).filter(col("rank") <= count)


def build_hourly_profiles(
    lines: DataFrame, min_lines: int = MIN_LINES_FOR_PROFILE
) -> DataFrame:
    """Return ``n_lines`` and a ``profile`` of 24 hourly shares per city.

    Cities with fewer than ``min_lines`` order lines are excluded.
    """
    hourly_counts = array(*(count_if(col("hour") == hour) for hour in _HOURS))
    return (
        select_complete_rows(lines, ["city", "hour"])
        .groupBy("city")
        .agg(F.count("*").alias("n_lines"), hourly_counts.alias("profile"))
        .filter(col("n_lines") >= min_lines)
        .withColumn("profile", transform("profile", lambda n: n / col("n_lines")))
    )


def cluster_cities(
    lines: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    min_lines: int = MIN_LINES_FOR_PROFILE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster cities by hourly profile, numbering clusters by their alphabetically first city."""
    cities = with_clusters(
        build_hourly_profiles(lines, min_lines), "profile", num_clusters, seed
    )
    first_cities = cities.groupBy("cluster").agg(F.min("city").alias("first_city"))
    cluster_ranks = top_n_rows(first_cities, ["first_city"], num_clusters)
    return cities.join(broadcast(cluster_ranks), "cluster").select(
        "city", "n_lines", (col("rank") - 1).alias("cluster"), "distance"
    )
