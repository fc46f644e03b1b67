"""Measures of association between columns: pairwise correlation and explained variance."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tablecraft.functions.numbers import finite_or_null, safe_divide
from tablecraft.functions.statistics import pearson_corr, has_multiple_values
from tablecraft.operators.aggregates import numeric_columns
from tablecraft.operators.reshaping import create_single_row_df, union_by_name

_MOMENTS = [
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "min_y",
    "max_x",
    "max_y",
]


def correlation_pairs(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns in a single pass.

    Returns ``feature_a``, ``feature_b``, ``n`` and ``corr``, including both orderings and the
    diagonal. Each pair uses the ``n`` rows where both values are present. Each task reduces its
    rows to centred moments per pair, which Spark then merges.
    """
    columns = numeric_columns(df)
    values = df.select(
        array(*(finite_or_null(col(name).cast("double")) for name in columns)).alias(
            "row"
        )
    )
    schema = ", ".join(
        ["low long", "high long", *(f"{name} double" for name in _MOMENTS)]
    )
    window = Window.partitionBy("low", "high")
    n = col("n")

    def subtract_global_mean(mean_col: str) -> Column:
        return col(mean_col) - F.sum(n * col(mean_col)).over(window) / F.sum(n).over(
            window
        )

    def sum_products(a: str, b: str) -> Column:
        return F.sum(col(a + b) + n * col(a) * col(b))

    r = try_divide(
        sum_products("x", "y"), sqrt(sum_products("x", "x") * sum_products("y", "y"))
    )
    both_vary = (F.max("max_x") > F.min("min_x")) & (F.max("max_y") > F.min("min_y"))
    corr = when(both_vary, when(F.abs(r) > 1, signum(r)).otherwise(r))
    upper_triangle = (
        values.mapInArrow(_pair_moments, schema)
        .withColumns(
            {"x": subtract_global_mean("mean_x"), "y": subtract_global_mean("mean_y")}
        )
        .groupBy("low", "high")
        .agg(F.sum(n).cast("bigint").alias("n"), corr.alias("corr"))
    )
    # The broadcast has at most one row per column pair. The left join keeps pairs with no data.
    all_pairs = _column_pairs(
        create_single_row_df(df.sparkSession, "row array<string>", columns)
    )
    cells = all_pairs.withColumns({"low": least("a", "b"), "high": greatest("a", "b")})
    return cells.join(broadcast(upper_triangle), ["low", "high"], "left").select(
        col("x").alias("feature_a"),
        col("y").alias("feature_b"),
        zeroifnull("n").alias("n"),
        when(col("a") == col("b"), signum("corr")).otherwise(col("corr")).alias("corr"),
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's ``_MOMENTS`` for each column pair with a complete observation."""
    moments: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        flat_values = batch["row"].flatten().to_numpy(zero_copy_only=False)
        columns = flat_values.reshape(len(batch), -1).T.copy()
        not_null = ~np.isnan(columns)
        for pair in zip(*np.triu_indices(len(columns)), strict=True):
            values = columns[list(pair)].compress(
                not_null[pair[0]] & not_null[pair[1]], axis=1
            )
            if values.size:
                moments[pair] = _update_moments(moments.get(pair), values)
    if moments:
        columns = [*np.array(list(moments)).T, *np.array(list(moments.values())).T]
        yield pa.record_batch(columns, ["low", "high", *_MOMENTS])


def _update_moments(moments: np.ndarray | None, values: np.ndarray) -> np.ndarray:
    """Merge new x and y values into the running moments (Chan, Golub and LeVeque, 1979)."""
    n = values.shape[1]
    means = values.mean(1)
    mins = values.min(1)
    maxs = values.max(1)
    x, y = values - means[:, None]
    products = np.array([x @ x, y @ y, x @ y])
    if moments is not None:
        (old_n,), old_means, old_products, old_mins, old_maxs = np.split(
            moments, [1, 3, 6, 8]
        )
        dx, dy = delta = old_means - means
        old_weight = old_n / (old_n + n)
        products += (
            old_products + np.array([dx * dx, dy * dy, dx * dy]) * n * old_weight
        )
        means, n = means + delta * old_weight, old_n + n
        mins = np.minimum(mins, old_mins)
        maxs = np.maximum(maxs, old_maxs)
    return np.concatenate([[n], means, products, mins, maxs])


def _column_pairs(df: DataFrame) -> DataFrame:
    """Explode the ``row`` array into all element pairs ``x``, ``y`` with indices ``a``, ``b``."""
    return df.select("row", posexplode("row").alias("a", "x")).select(
        "a", "x", posexplode("row").alias("b", "y")
    )


def pairs_to_matrix(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot correlation pairs into a square matrix with one row and one column per feature."""
    grouped = pairs.groupBy(col("feature_a").alias("feature"))
    return grouped.pivot("feature_b", list(features)).agg(F.max("corr"))


def matrix_to_pairs(matrix: DataFrame) -> DataFrame:
    """Unpivot the output of ``pairs_to_matrix`` to one row per cell, including null cells."""
    labelled = matrix.withColumnRenamed("feature", "feature_a")
    return labelled.unpivot("feature_a", None, "feature_b", "corr")


def variance_explained(
    df: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute the fraction of the target's variance that each ``feature`` explains on its own.

    ``explained`` is r squared for numeric features and eta squared (the between-group fraction)
    for categorical ones, over the ``n`` rows where both feature and target are present.
    ``adjusted`` corrects for the ``k`` fitted parameters, since a feature with a distinct value
    per row explains all the variance. ``df`` is read more than once.
    """
    input_df = df.withColumn("y", col(target_col).cast("double"))

    def unpivot_features(features: Sequence[str]) -> DataFrame:
        return input_df.unpivot("y", list(features), "feature", "x").dropna()

    n_rows = count("*").alias("n")
    r_squared = (pearson_corr("x", "y") ** 2).alias("explained")
    numeric_stats = (
        unpivot_features(numeric_cols).groupBy("feature").agg(n_rows, r_squared)
    )

    sum_squares = var_pop("y") * count("*")
    total_sum_squares = when(has_multiple_values("y", "x"), sum_squares).alias("total")
    totals = (
        unpivot_features(categorical_cols)
        .groupBy("feature")
        .agg(n_rows, total_sum_squares)
    )
    categorical_stats = (
        unpivot_features(categorical_cols)
        .groupBy("feature", "x")
        .agg(sum_squares.alias("within"))
        .groupBy("feature")
        .agg(count("*").alias("k"), F.sum("within").alias("within"))
        .join(broadcast(totals), "feature")
        .select(
            "feature",
            "n",
            "k",
            F.abs(1 - safe_divide("within", "total")).alias("explained"),
        )
    )

    # The tables joined below have one row per feature. The left join keeps features with no data.
    names = create_single_row_df(
        df.sparkSession, "names array<string>", [*numeric_cols, *categorical_cols]
    )
    features = names.select(explode("names").alias("feature"))
    n = zeroifnull("n")
    k = when(col("feature").isin(*numeric_cols), 2).otherwise(zeroifnull("k"))
    adjusted = when(n > k, 1 - (1 - col("explained")) * (n - 1) / (n - k))
    return features.join(
        broadcast(union_by_name([numeric_stats, categorical_stats])), "feature", "left"
    ).select(
        "feature", n.alias("n"), k.alias("k"), "explained", adjusted.alias("adjusted")
    )
