"""Check that a small micro-batch scans only a small fraction of a live table's history."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, xxhash64

from tablecraft.sources.incremental import IncrementalTable
from tablecraft.sources.inputs import DEATHS, HOUSING_SALES
from tablecraft.streaming.epidemic import RunningVaccinations, WorldDaily
from tablecraft.streaming.feeds import read_feed
from tablecraft.streaming.housing import CleanSales
from tablecraft.streaming.sales import PairCounts
from tests.support import (
    LARGE_SCALE_CONF,
    measure_shuffle_bytes,
    measure_input_rows,
    settings,
)


@pytest.mark.parametrize(
    "kind", [RunningVaccinations, WorldDaily, CleanSales, PairCounts]
)
def test_single_row_batch_scans_small_fraction_of_history(
    spark, sample_dir, tmp_path, kind
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    table = kind(spark, f"{tmp_path}/table")
    history = {source: source.load(spark, data_dir) for source in table.sources}
    n_stored = sum(df.count() for df in history.values())

    def ingest_and_measure(batches):
        for source, df in batches.items():
            df.write.mode("append").parquet(f"{tmp_path}/{source.name}")
        feeds = [
            read_feed(spark, source, f"{tmp_path}/{source.name}", None)
            for source in history
        ]
        return measure_input_rows(spark, lambda: table.start(*feeds).awaitTermination())

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        if kind is WorldDaily:
            table.begin_with(DEATHS.load(spark, data_dir))
            n_stored += DEATHS.load(spark, data_dir).count()
        ingest_and_measure(history)
        source = table.sources[0]
        one_row = (
            history[source].dropna().orderBy(xxhash64(*source.schema.names)).limit(1)
        )
        assert 0 < ingest_and_measure({source: one_row}) < 0.1 * n_stored


def test_new_parcel_sales_are_not_shuffled_for_history_lookup(
    spark, sample_dir, tmp_path
):
    sales = HOUSING_SALES.load(spark, sample_dir)
    sales.write.parquet(f"{tmp_path}/feed")
    feed = read_feed(spark, HOUSING_SALES, f"{tmp_path}/feed")
    table = CleanSales(spark, f"{tmp_path}/table")
    with settings(spark, LARGE_SCALE_CONF):
        baseline = measure_shuffle_bytes(spark, sales.repartition("parcel_id").collect)
        assert (
            measure_shuffle_bytes(spark, lambda: table.start(feed).awaitTermination())
            < 4 * baseline
        )


def test_sparse_key_lookup_skips_data_between_keys(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["key"])
    table.append(spark.range(200_000).select((col("id") * 7919 % 200_000).alias("key")))
    matches = table.read(matching=spark.range(5, 200_000, 99_000).toDF("key"))
    assert 3 < measure_input_rows(spark, matches.collect) < 20_000
    assert sorted(row.key for row in matches.collect()) == [5, 99_005, 198_005]
