"""Check that query plans have the properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, lit, md5, spark_partition_id, sqrt, when

from tablecraft.operators.baskets import Baskets
from tablecraft.plans.epidemic import queries as epidemic
from tablecraft.plans.epidemic import vaccination
from tablecraft.plans.films import queries as films
from tablecraft.plans.housing import cleaning
from tablecraft.plans.housing import queries as housing
from tablecraft.plans.sales import queries as sales
from tablecraft.scratch import checkpoint
from tests.support import (
    LARGE_SCALE_CONF,
    named_params,
    executed_plan,
    largest_partition_share,
    settings,
)

COLUMNS_READ = {
    epidemic.global_totals: {"continent", "new_cases", "new_deaths"},
    epidemic.doses_per_person: {
        "location",
        "date",
        "continent",
        "population",
        "new_vaccinations",
    },
    housing.filled_addresses: {"unique_id", "parcel_id", "property_address"},
    sales.by_month: {"order_date", "quantity_ordered", "price_each"},
    sales.top_pairs: {"line_pos", "order_id", "product", "order_date"},
    films.year_audit: {"year", "released"},
}

# Per query: a filter that must be pushed down to Parquet, and the number of tables it applies to.
PUSHED_FILTERS = {
    epidemic.fatality_of_location: ("EqualTo(location,United States)", 1),
    epidemic.matching_coverage_view: ("StringContains(location,States)", 2),
    epidemic.age_mortality_view: ("EqualTo(date,ScalarSubquery", 2),
}

# Disable broadcast joins and let AQE coalesce partitions by input size, regardless of output size.
COALESCE_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


@pytest.fixture
def plan_of(spark, sample_dir, monkeypatch):
    """Yield a function that returns a query's final plan followed by its checkpoints' plans."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpointed = []

    def checkpoint_spy(df):
        checkpointed.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda query: "\n".join(
            map(executed_plan, [query(spark, sample_dir), *checkpointed])
        )


@pytest.mark.parametrize(("query", "columns"), named_params(COLUMNS_READ))
def test_plans_prune_columns_and_avoid_python_udfs_and_cross_joins(
    plan_of, query, columns
):
    plan = plan_of(query)
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", schemas)) == columns
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(("query", "expected"), named_params(PUSHED_FILTERS))
def test_filters_are_pushed_down_to_all_table_scans(plan_of, query, expected):
    pushed_filter, n_tables = expected
    scans = [line for line in plan_of(query).splitlines() if pushed_filter in line]
    assert len({re.search(r"(\w+)\.parquet", scan)[1] for scan in scans}) == n_tables


def test_lines_per_order_are_limited_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(sales.top_pairs))


def test_running_doses_splits_skewed_key_across_partitions(spark):
    location = when(col("id") % 3 == 0, "hot").otherwise(md5(col("id").cast("string")))
    deaths = spark.range(60_000, numPartitions=8).select(
        location.alias("location"),
        lit("2021-01-01").cast("date").alias("date"),
        lit("Asia").alias("continent"),
        sqrt("id").alias("population"),
    )
    doses = checkpoint(
        deaths.select("location", "date", lit(2).alias("new_vaccinations")).distinct()
    )
    with settings(spark, LARGE_SCALE_CONF):
        totals = vaccination.running_doses(deaths, doses)
        hot_rows = checkpoint(totals).filter("total_vaccinations = 40000")
    assert hot_rows.count() == 20_000
    assert largest_partition_share(hot_rows) < 0.5


def test_running_doses_spreads_many_to_many_join_across_partitions(spark):
    location = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    days = spark.range(6000).select(
        location.alias("location"), lit("2021-01-01").cast("date").alias("date")
    )
    days = checkpoint(days)
    deaths = days.withColumns({"continent": lit("Asia"), "population": lit(1.0)})
    with settings(spark, COALESCE_PARTITIONS_CONF):
        totals = vaccination.running_doses(
            deaths, days.withColumn("new_vaccinations", lit(2))
        )
        counts = (
            totals.groupBy(spark_partition_id(), "total_vaccinations").count().collect()
        )
    hot_counts = [n for _, total, n in counts if total == 8_000_000]
    assert (sum(hot_counts), sum(n for _, total, n in counts if total == 2)) == (
        4_000_000,
        4000,
    )
    assert max(hot_counts) < sum(hot_counts) / 3


def test_lines_with_listing_spreads_large_order_across_partitions(spark):
    lines = spark.range(4000).select(
        lit("long").alias("order"), "id", lit("item").alias("item")
    )
    with settings(spark, COALESCE_PARTITIONS_CONF):
        result = Baskets.from_lines(
            checkpoint(lines), "order", "id", "item"
        ).lines_with_listing()
        assert largest_partition_share(result) < 1 / 3
        assert (
            result.filter(col("listing") == ",".join(["item"] * 4000)).count() == 4000
        )


def test_fill_addresses_uses_skew_join_for_hot_parcel(spark):
    id_hash = md5(col("id").cast("string"))
    df = spark.range(60_000, numPartitions=8).select(
        when(col("id") % 3 == 0, "hot")
        .otherwise(col("id").cast("string"))
        .alias("parcel_id"),
        when(col("id") % 100 == 0, id_hash).alias("property_address"),
        id_hash.alias("legal_reference"),
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = executed_plan(cleaning.fill_addresses(df))
    assert "skew=true" in plan
    assert "Window" not in plan
