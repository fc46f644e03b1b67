"""Queries that populate each live table by replaying source tables from a data folder as streams."""

from pyspark.sql import DataFrame, SparkSession

from tablecraft.scratch import make_scratch_path
from tablecraft.sources.inputs import (
    DEATHS,
    HOUSING_SALES,
    ORDER_LINES,
    REVISIONS,
    VACCINATIONS,
)
from tablecraft.sources.tables import Source
from tablecraft.streaming.epidemic import LatestStatus, RunningVaccinations, WorldDaily
from tablecraft.streaming.feeds import replay
from tablecraft.streaming.housing import CleanSales
from tablecraft.streaming.sales import HourlyRevenue, PairCounts


def _replay_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return replay(source.load(spark, data_dir), source)


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per city and hour."""
    table = HourlyRevenue(spark, make_scratch_path(spark, "hourly_revenue"))
    return table.catch_up(_replay_source(spark, data_dir, ORDER_LINES))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts for all pairs of products bought together."""
    table = PairCounts(spark, make_scratch_path(spark, "pair_counts"))
    return table.catch_up(_replay_source(spark, data_dir, ORDER_LINES))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revised metrics for each location."""
    table = LatestStatus(spark, make_scratch_path(spark, "latest_status"))
    return table.catch_up(_replay_source(spark, data_dir, REVISIONS))


def revised_world_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global daily cases and deaths with all revisions applied."""
    table = WorldDaily(spark, make_scratch_path(spark, "world_daily"))
    table.begin_with(DEATHS.load(spark, data_dir))
    return table.catch_up(_replay_source(spark, data_dir, REVISIONS))


def running_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of doses for each country."""
    table = RunningVaccinations(spark, make_scratch_path(spark, "running_doses"))
    return table.catch_up(
        _replay_source(spark, data_dir, DEATHS),
        _replay_source(spark, data_dir, VACCINATIONS),
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned property sales."""
    table = CleanSales(spark, make_scratch_path(spark, "clean_sales"))
    return table.catch_up(_replay_source(spark, data_dir, HOUSING_SALES))
