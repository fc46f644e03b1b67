"""Streaming epidemic metrics computed from the daily report and revision streams."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, struct

from tablecraft.functions.nulls import all_present
from tablecraft.operators.cleaning import keep_last
from tablecraft.operators.joins import broadcast_if_small, lookup_join
from tablecraft.operators.reshaping import union_by_name
from tablecraft.plans.epidemic import mortality
from tablecraft.plans.epidemic.pairing import joined
from tablecraft.plans.epidemic.panels import (
    PANEL_KEY,
    is_country_with_population,
    cast_panel_types,
)
from tablecraft.plans.epidemic.revisions import RevisedPanel, conform_revisions
from tablecraft.scratch import checkpoint
from tablecraft.sources.incremental import BATCH_NO, IncrementalTable, KeyedTable
from tablecraft.sources.inputs import DEATHS, REVISIONS, VACCINATIONS
from tablecraft.streaming.live import LiveTable


class LatestStatus(LiveTable):
    """The latest metrics per location, taken from the highest revision of its latest date."""

    sources = (REVISIONS,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path, KeyedTable(spark, f"{path}/status", ["location"]))

    def changes(self, revisions: DataFrame) -> DataFrame:
        metrics = cast_panel_types(revisions).select(
            *PANEL_KEY, "revision_id", "total_cases", "total_deaths"
        )
        latest_metrics = keep_last(metrics, ["location"], struct("date", "revision_id"))
        return latest_metrics.select("*", mortality.case_fatality_rate())


class WorldDaily(LiveTable):
    """Global new cases and deaths per day, updated as revisions replace earlier values.

    Dates affected by a batch are re-aggregated from the revised panel. Subtracting the old
    values instead would accumulate floating-point error.
    """

    sources = (REVISIONS,)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path, RevisedPanel(spark, f"{path}/panel"))
        self._days = KeyedTable(spark, f"{path}/days", ["date"])

    def begin_with(self, raw_deaths: DataFrame) -> None:
        """Seed the panel and its daily totals if missing. Call before starting the stream."""
        if not self._received.exists():
            self._received.create(raw_deaths)
        if not self._days.exists():
            self._days.append(_aggregate_world_daily(self._received.newest()))

    def changes(self, revisions: DataFrame) -> DataFrame:
        return conform_revisions(revisions)

    def refresh(self, batch_no: int) -> None:
        affected_dates = self._received.newest().select("date").distinct()
        daily_metrics = _aggregate_world_daily(
            self._received.read(matching=affected_dates)
        )
        # A date left with no country rows after a revision has nothing to upsert and stays deleted.
        self._days.append(daily_metrics, batch_no, delete=affected_dates)

    def read(self) -> DataFrame:
        return self._days.read()


def _aggregate_world_daily(deaths: DataFrame) -> DataFrame:
    return mortality.global_daily_metrics(deaths).select(
        "date", "world_new_cases", "world_new_deaths", "daily_death_percentage"
    )


class RunningVaccinations(LiveTable):
    """Running dose totals per country, from two streams whose rows may arrive out of order.

    A matching row can arrive arbitrarily late, so a stream-stream join would need unbounded
    state. Instead, the input rows and the totals per location and date are persisted to tables.
    Each batch recomputes a location's totals only from its earliest date in that batch,
    continuing from the preceding total.
    """

    sources = (DEATHS, VACCINATIONS)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path, IncrementalTable(spark, f"{path}/rows", PANEL_KEY))
        self._totals = KeyedTable(spark, f"{path}/totals", PANEL_KEY)

    def changes(self, deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
        """Union both streams; only rows from the deaths panel have a non-null population."""
        reports = (
            cast_panel_types(deaths)
            .filter(is_country_with_population())
            .select(*PANEL_KEY, "population")
        )
        doses = cast_panel_types(vaccinations).select(*PANEL_KEY, "new_vaccinations")
        return union_by_name([reports, doses]).filter(all_present(*PANEL_KEY))

    def refresh(self, batch_no: int) -> None:
        earliest_dates = (
            self._received.newest()
            .groupBy("location")
            .agg(F.min("date").alias("since"))
        )
        cutoffs = broadcast_if_small(checkpoint(earliest_dates))
        locations = cutoffs.select("location")
        is_stale = col("date") >= col("since")

        # Each report joins to every dose row with the same key, so doses count once per report.
        n_reports = count("population")
        daily_doses = (
            lookup_join(
                self._received.read(matching=locations), cutoffs, ["location"], "inner"
            )
            .filter(is_stale)
            .groupBy(PANEL_KEY)
            .agg(
                (n_reports * F.sum("new_vaccinations")).alias("doses"),
                n_reports.between(1, count("*") - 1).alias("paired"),
            )
            .filter("paired")
        )
        if self._totals.exists():
            existing_totals = self._totals.changes(matching=locations)
            prior_totals = lookup_join(
                existing_totals, cutoffs, ["location"], "inner"
            ).filter(~is_stale)
            last_total = max_by("total_vaccinations", struct("date", BATCH_NO))
            # The carried-forward total has a null date, so it sorts first in the window.
            daily_doses = union_by_name(
                [
                    daily_doses,
                    prior_totals.groupBy("location").agg(last_total.alias("doses")),
                ]
            )
        # There is now one row per location and date, so the date range bounds the window size.
        running_total = F.sum("doses").over(
            Window.partitionBy("location").orderBy("date")
        )
        totals = daily_doses.select(
            *PANEL_KEY, running_total.alias("total_vaccinations")
        )
        self._totals.append(totals.filter(isnotnull("date")), batch_no)

    def read(self) -> DataFrame:
        # Input rows are committed before their totals, so exclude rows from an incomplete batch.
        processed_rows = self._received.changes().filter(
            col(BATCH_NO) <= self._totals.last_batch()
        )
        doses = processed_rows.filter(isnull("population")).select(
            *PANEL_KEY, "new_vaccinations"
        )
        joined_df = joined(processed_rows.select(*PANEL_KEY, "population"), doses)
        return lookup_join(joined_df, self._totals.read().hint("merge"), PANEL_KEY)
