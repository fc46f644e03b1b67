"""Yearly repeat-sales price index (Bailey, Muth and Nourse, 1963).

Prices are compared within each parcel, so the mix of properties sold does not affect the index.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, log, struct, year

from tablecraft.functions.nulls import all_present
from tablecraft.functions.numbers import finite_or_null


def aggregate_resales(clean_sales: DataFrame) -> DataFrame:
    """Return resale count ``n`` and total log ``growth`` per (``earlier``, ``later``) year pair.

    A resale is two consecutive sales of a parcel in different years: the last of one year and the
    first of a later one. Each parcel is therefore aggregated to one row per year before sorting.
    """
    sale = struct("sale_date_converted", "unique_id", log("sale_price").alias("level"))
    yearly = (
        clean_sales.filter(all_present("parcel_id", "sale_date_converted"))
        .filter(finite_or_null("sale_price") > 0)
        .groupBy("parcel_id", year("sale_date_converted").alias("later"))
        .agg(
            F.min(sale)["level"].alias("opening"), F.max(sale)["level"].alias("closing")
        )
    )
    window = Window.partitionBy("parcel_id").orderBy("later")
    growth = col("opening") - lag("closing").over(window)
    return (
        yearly.select(
            lag("later").over(window).alias("earlier"), "later", growth.alias("growth")
        )
        .dropna()
        .groupBy("earlier", "later")
        .agg(count("*").alias("n"), F.sum("growth").alias("growth"))
    )


def compute_price_index(clean_sales: DataFrame) -> DataFrame:
    """Compute ``n_resales`` and the least-squares ``price_index`` per ``sale_year`` with a resale.

    The earliest year is the base, with index 100. Years not connected to it by a chain of resales
    have a null index. Only one row per pair of calendar years is collected to the driver.
    """
    pairs = aggregate_resales(clean_sales).toArrow()
    n = pairs["n"].to_numpy()
    growth = pairs["growth"].to_numpy()
    years, idx = np.unique(
        np.concatenate([pairs["earlier"], pairs["later"]]), return_inverse=True
    )
    earlier, later = idx.reshape(2, -1)

    adj = np.zeros((len(years), len(years)), np.int64)
    adj[earlier, later] = adj[later, earlier] = n
    connected = np.arange(len(years)) == 0
    while (frontier := adj[connected].any(axis=0) & ~connected).any():
        connected |= frontier

    # Solve the normal equations, excluding the base year, whose log index is fixed at 0.
    free = np.flatnonzero(connected)[1:]
    rhs = np.bincount(later, growth, len(years)) - np.bincount(
        earlier, growth, len(years)
    )
    log_index = np.zeros(len(years))
    log_index[free] = np.linalg.solve(
        (np.diag(adj.sum(0)) - adj)[np.ix_(free, free)], rhs[free]
    )
    index = pa.array(100 * np.exp(log_index), mask=~connected)
    columns = {
        "sale_year": years.astype(np.int32),
        "n_resales": adj.sum(0),
        "price_index": index,
    }
    return clean_sales.sparkSession.createDataFrame(pa.table(columns))
