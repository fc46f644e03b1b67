"""Check that live tables converge to the batch results despite crashes, replays and late data."""

import datetime as dt

import pytest

from tablecraft.plans.epidemic import sql as epidemic_sql
from tablecraft.plans.housing import sql as housing_sql
from tablecraft.plans.sales import sql as sales_sql
from tablecraft.sources.inputs import DEATHS, HOUSING_SALES, REVISIONS, VACCINATIONS
from tablecraft.sources.tables import MissingColumnError
from tablecraft.streaming import queries, sql
from tablecraft.streaming.epidemic import LatestStatus, RunningVaccinations, WorldDaily
from tablecraft.streaming.feeds import read_feed, replay
from tablecraft.streaming.housing import CleanSales
from tablecraft.streaming.sales import HourlyRevenue, PairCounts
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    named_params,
    stopping_before_commit,
)

REFERENCE_SQL = {
    queries.hourly_revenue: sql.HOURLY_REVENUE,
    queries.pair_counts: sales_sql.PAIR_COUNTS,
    queries.latest_status: sql.LATEST_STATUS,
    queries.revised_world_daily: sql.REVISED_WORLD_DAILY,
    queries.running_doses: epidemic_sql.RUNNING_DOSES,
    queries.clean_sales: housing_sql.CLEAN_SALES,
}

# Per live table: the backing table that a batch commits last, and the SQL for the expected result.
TABLES = {
    HourlyRevenue: ("totals", sql.HOURLY_REVENUE),
    PairCounts: ("counts", sales_sql.PAIR_COUNTS),
    LatestStatus: ("status", sql.LATEST_STATUS),
    WorldDaily: ("days", sql.REVISED_WORLD_DAILY),
    RunningVaccinations: ("totals", epidemic_sql.RUNNING_DOSES),
    CleanSales: ("clean", housing_sql.CLEAN_SALES),
}

FIRST = dt.date(2021, 1, 1)
SECOND = dt.date(2021, 1, 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a source's feed folder and returns the stream."""

    def append_to_feed(source, rows):
        folder = f"{tmp_path}/{source.name}"
        spark.createDataFrame(rows, source.schema).coalesce(1).write.mode(
            "append"
        ).parquet(folder)
        return read_feed(spark, source, folder)

    return append_to_feed


@pytest.mark.parametrize(("query", "statement"), named_params(REFERENCE_SQL))
def test_replays_match_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


@pytest.mark.parametrize(("kind", "setup"), named_params(TABLES))
def test_recovers_from_crashes_before_and_after_batch_commit(
    spark, awkward_dir, tmp_path, kind, setup
):
    last_committed_table, statement = setup
    feeds = [replay(source.load(spark, awkward_dir), source) for source in kind.sources]

    class CrashAfterCommit(kind):
        def refresh(self, batch_id):
            super().refresh(batch_id)
            raise Stopped("stopped after storing")

    def run_stream(table_class):
        table = table_class(spark, str(tmp_path))
        if kind is WorldDaily:
            table.begin_with(DEATHS.load(spark, awkward_dir))
        return table.catch_up(*feeds)

    with stopping_before_commit(last_committed_table, after=1):
        run_stream(kind)
    with pytest.raises(Exception, match="stopped after storing"):
        run_stream(CrashAfterCommit)
    assert_matches_sql(run_stream(kind), statement, awkward_dir)


def test_rejects_feed_with_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/feed")
    with pytest.raises(MissingColumnError, match="revision_id"):
        read_feed(spark, REVISIONS, f"{tmp_path}/feed")


def test_deduplication_is_recomputed_when_filled_address_changes(
    spark, tmp_path, deliver
):
    def ingest(*sales):
        rows = [
            (unique_id, "P1", address, None, price, "D1", "N", None)
            for unique_id, address, price in sales
        ]
        result = CleanSales(spark, f"{tmp_path}/table").catch_up(
            deliver(HOUSING_SALES, rows)
        )
        return result.select("unique_id", "address")

    assert_same_rows(ingest((5, "B ST", 1.0)), [(5, "B ST")])
    assert_same_rows(ingest((4, None, 1.0)), [(4, "B ST")])
    assert_same_rows(ingest((9, "A ST", 2.0)), [(4, "A ST"), (5, "B ST"), (9, "A ST")])


def test_null_parcels_and_duplicate_sales_are_cleaned_across_batches(
    spark, tmp_path, deliver
):
    def ingest(*sales):
        rows = [(*sale, None, None, None, None, None) for sale in sales]
        result = CleanSales(spark, f"{tmp_path}/table").catch_up(
            deliver(HOUSING_SALES, rows)
        )
        return result.select("unique_id", "address")

    first_batch = [(5, None, None), (6, None, "A ST"), (7, "", None), (7, "", None)]
    assert_same_rows(ingest(*first_batch), [(5, None), (6, "A ST"), (7, None)])
    second_batch = [(4, None, None), (6, None, "A ST"), (8, "", "")]
    assert_same_rows(ingest(*second_batch), [(4, None), (6, "A ST"), (7, "")])
    assert_same_rows(ingest(), [(4, None), (6, "A ST"), (7, "")])


def test_late_arriving_day_updates_subsequent_running_totals(spark, tmp_path, deliver):
    def ingest(report_days, doses):
        reports = [("X", day, "Asia", 10.0, *[None] * 4) for day in report_days]
        feeds = deliver(DEATHS, reports), deliver(
            VACCINATIONS, [("X", *dose, *[None] * 6) for dose in doses]
        )
        return (
            RunningVaccinations(spark, f"{tmp_path}/table")
            .catch_up(*feeds)
            .select("date", "total_vaccinations")
        )

    assert_same_rows(ingest([SECOND], [(FIRST, "3"), (SECOND, "4")]), [(SECOND, 4)])
    assert_same_rows(ingest([FIRST], []), [(FIRST, 3), (SECOND, 7)])


def test_day_is_deleted_when_revision_removes_its_last_country_row(
    spark, tmp_path, deliver
):
    table = WorldDaily(spark, f"{tmp_path}/table")
    reports = [("X", day, "Asia", 10.0, 4.0, 4.0, "1", "1") for day in (FIRST, SECOND)]
    table.begin_with(spark.createDataFrame(reports, DEATHS.schema))
    revision = (1, dt.datetime(2021, 2, 1), "X", FIRST, None, 10.0, 4.0, 4.0, "1", "1")
    assert_same_rows(
        table.catch_up(deliver(REVISIONS, [revision])), [(SECOND, 4.0, 1, 25.0)]
    )
