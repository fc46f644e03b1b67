"""Product recommendations for each buyer, evaluated on a time-based holdout set."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tablecraft.functions.dates import BEFORE, label_period
from tablecraft.operators.aggregates import select_complete_rows
from tablecraft.operators.recommendation import Purchases
from tablecraft.operators.reshaping import union_by_name
from tablecraft.scratch import checkpoint

TRAINING_CUTOFF = dt.date(2019, 11, 1)
OFFERS_PER_BUYER = 10
SEED = 42


class Recommendations(NamedTuple):
    """The model's ``offers``, and the holdout ``hits`` of the model and the popularity baseline."""

    offers: DataFrame
    hits: DataFrame


def recommend(
    lines: DataFrame,
    cutoff: dt.date = TRAINING_CUTOFF,
    top_k: int = OFFERS_PER_BUYER,
    seed: int = SEED,
) -> Recommendations:
    """Recommend the top-scoring unpurchased products to each buyer seen before the cutoff.

    Buyers are identified by delivery address. Lines on or after the cutoff are held out and used
    only to count hits.
    """
    labeled_df = lines.withColumn(
        "period", label_period(col("order_date").cast("date"), cutoff)
    )
    history_df = checkpoint(
        select_complete_rows(labeled_df, ["purchase_address", "product", "period"])
        .toDF("buyer", "item", "period")
        .distinct()
    )
    is_training = col("period") == BEFORE
    purchases = Purchases.of(history_df.filter(is_training))
    holdout_df = history_df.filter(~is_training)

    offers_by_method = {
        "model": purchases.offers(purchases.fit(seed), top_k),
        "baseline": purchases.offers(purchases.most_popular(), top_k),
    }
    # Use buyer as the only join key so each buyer's offers are shuffled together and compress well.
    hits_df = union_by_name(
        offers_df.join(
            holdout_df.select("buyer", col("item").alias("bought")), "buyer"
        ).agg(
            lit(method).alias("method"),
            count_if(col("item") == col("bought")).alias("hits"),
        )
        for method, offers_df in offers_by_method.items()
    )
    model_offers_df = offers_by_method["model"].toDF(
        "purchase_address", "rank", "product", "score"
    )
    return Recommendations(model_offers_df, hits_df)
