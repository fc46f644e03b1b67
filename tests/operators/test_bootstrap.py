"""Test bootstrap resampling against its theoretical moments."""

import math

import numpy as np
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import col, desc, least, lit, sqrt

from tablecraft.operators.bootstrap import bootstrap_means, count_draws_below, resample
from tests.support import assert_same_rows, collect_rows

REPLICATES = 4000


@given(
    strategies.lists(strategies.integers(1, 10**12), min_size=1, max_size=5),
    strategies.integers(0, 2**64 - 1),
)
def test_block_draw_counts_sum_to_sample_size(block_sizes, key):
    edges = np.cumsum([0, *block_sizes]).tolist()
    draw_counts = np.diff(
        [count_draws_below(edge, edges[-1], key, 5) for edge in edges], axis=0
    )
    assert (draw_counts >= 0).all()
    assert (draw_counts.sum(axis=0) == edges[-1]).all()


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_replicates_match_theoretical_mean_and_standard_error(spark, block_rows):
    rng = np.random.default_rng(8)
    groups = {
        "distinct": [rng.lognormal(size=300), -rng.uniform(size=40)],
        "repetitive": [rng.integers(0, 3, size=900).astype(float)],
        None: [np.array([2.5])],
    }
    rows = [
        (group, stratum, float(value), 1.0)
        for group, strata in groups.items()
        for stratum, values in enumerate(strata)
        for value in values
    ]
    df = spark.createDataFrame(rows, "group string, stratum int, x double, one double")
    actual = collect_rows(
        bootstrap_means(
            df, ["x", "one"], REPLICATES, 1, ["group"], ["stratum"], block_rows
        )
    )

    assert len(actual) == len(groups)
    for group, n_strata, means, constant_means in actual:
        strata = groups[group]
        std_error = math.sqrt(sum(values.var() / len(values) for values in strata))
        assert n_strata == len(strata)
        # The mean of a constant 1 stays 1 only if each stratum is resampled to its original size.
        assert constant_means == pytest.approx([n_strata] * REPLICATES, abs=1e-12)
        assert np.mean(means) == pytest.approx(
            sum(map(np.mean, strata)), abs=0.07 * std_error
        )
        assert np.std(means) == pytest.approx(std_error, rel=0.05)


def test_replicates_depend_on_seed_not_partitioning(spark):
    df = spark.range(200).select(sqrt("id").alias("x"))

    def compute_replicates(input_df, seed):
        return bootstrap_means(input_df, ["x"], 50, seed, block_rows=32).first()["x"]

    baseline = compute_replicates(df.coalesce(1), 1)
    assert compute_replicates(df.orderBy(desc("x")).repartition(7), 1) == pytest.approx(
        baseline, rel=1e-12
    )
    assert compute_replicates(df, 2) != pytest.approx(baseline, rel=1e-6)


def test_resample_preserves_stratum_sizes(spark):
    df = spark.range(9000).select(
        (col("id") < 3000).alias("side"), least("id", lit(6000)).alias("x")
    )
    sample = resample(df, ["side"], seed=1)
    assert_same_rows(sample.drop("times_drawn"), df)
    assert_same_rows(resample(df.repartition(3), ["side"], seed=1), sample)
    assert not resample(df, ["side"], seed=2).exceptAll(sample).isEmpty()

    for _, counts in sample.toPandas().groupby("side")["times_drawn"]:
        assert counts.sum() == len(counts)
        for n_draws in (0, 1):
            assert abs(
                (counts == n_draws).sum() - len(counts) / math.e
            ) <= 3 * math.sqrt(len(counts))
