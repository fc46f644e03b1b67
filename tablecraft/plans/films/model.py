"""Predict a film's gross revenue from its other features, using a time-based train/test split."""

from typing import NamedTuple

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from tablecraft.functions.statistics import regression_intercept, slope
from tablecraft.scratch import checkpoint

FIRST_TEST_YEAR = 2012

# Feature hashing uses a fixed number of buckets, so unseen categories need no vocabulary.
_CATEGORICAL_COLUMNS = ["genre", "rating"]
_NUM_HASH_FEATURES = 128

# Strength of the ridge penalty, roughly equivalent to this many training rows.
_PRIOR_WEIGHT = 5.0


class GrossForecast(NamedTuple):
    """Test set ``predictions``, and ``errors`` (RMSE) for the model and a baseline."""

    predictions: DataFrame
    errors: DataFrame


def forecast_gross(
    films: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> GrossForecast:
    """Fit a ridge regression of log gross and score held-out films from ``first_test_year`` on.

    The baseline regresses log gross on log budget, falling back to the training mean when the
    budget is missing.
    """
    year = col("released_year")
    is_test = when(year.rlike(r"^[0-9]{4}\z"), year.try_cast("int") >= first_test_year)
    labeled_df = checkpoint(
        films.filter(col("gross") > 0).select(
            *[
                "name",
                "released",
                "budget",
                "gross",
                "votes",
                "score",
                "runtime",
                *_CATEGORICAL_COLUMNS,
            ],
            log("gross").alias("log_gross"),
            log("budget").alias("log_budget"),
            is_test.otherwise(False).alias("is_test"),
        )
    )
    train_df = labeled_df.filter(~col("is_test"))
    test_df = labeled_df.filter("is_test")
    n_training, mean_log_gross, baseline_slope, baseline_intercept = train_df.agg(
        count("*"),
        avg("log_gross"),
        slope("log_budget", "log_gross"),
        regression_intercept("log_budget", "log_gross"),
    ).first()

    if n_training > 1:
        ridge = LinearRegression(
            labelCol="log_gross", solver="normal", regParam=_PRIOR_WEIGHT / n_training
        )
        scored_df = ridge.fit(_with_features(train_df)).transform(
            _with_features(test_df)
        )
    else:
        scored_df = test_df.withColumn("prediction", lit(mean_log_gross).cast("double"))
    baseline = coalesce(
        lit(baseline_intercept) + lit(baseline_slope) * col("log_budget"),
        lit(mean_log_gross),
    )

    return GrossForecast(
        scored_df.select(
            "name",
            "released",
            "budget",
            "gross",
            col("prediction").alias("predicted_log_gross"),
        ),
        scored_df.agg(
            lit(n_training).cast("bigint").alias("n_training"),
            count("*").alias("n_test"),
            _root_mean_squared_error(col("prediction")).alias("model_rmse"),
            _root_mean_squared_error(baseline).alias("baseline_rmse"),
        ),
    )


def _with_features(films: DataFrame) -> DataFrame:
    """Add a feature vector of log measures, missing-value indicators and hashed categories."""
    features = {}
    for measure in ("budget", "votes", "score", "runtime"):
        log_value = when(col(measure) > 0, log1p(measure))
        features[f"{measure}_term"] = zeroifnull(log_value)
        features[f"no_{measure}"] = log_value.isNull().cast("double")
    # Budget and votes are highly correlated, so add interaction terms that give each more weight
    # when the other is missing.
    features["votes_alone"] = features["votes_term"] * features["no_budget"]
    features["budget_alone"] = features["budget_term"] * features["no_votes"]
    features["neither"] = features["no_budget"] * features["no_votes"]

    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="categories",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*features, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(films.withColumns(features)))


def _root_mean_squared_error(prediction: Column) -> Column:
    return sqrt(avg((prediction - col("log_gross")) ** 2))
