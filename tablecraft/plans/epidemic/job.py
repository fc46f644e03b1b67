"""Job entry points to publish the epidemic reports and to revise or repair the stored panel."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tablecraft.functions.nulls import all_present
from tablecraft.operators.reshaping import union_by_name
from tablecraft.plans.epidemic import (
    mortality,
    pairing,
    panels,
    repair,
    vaccination,
    views,
)
from tablecraft.plans.epidemic.revisions import RevisedPanel
from tablecraft.scratch import checkpoint, write_scratch_table
from tablecraft.sources.csv_files import write_csv
from tablecraft.sources.inputs import DEATHS, REVISIONS, VACCINATIONS
from tablecraft.sources.outputs import OutputFolder, run_concurrently
from tablecraft.sources.relations import parquet_relation, replace_view

PANEL_REPORTS = {
    "epi_panel": mortality.sorted_panel,
    "epi_global_totals": mortality.global_totals,
    "epi_world_daily": mortality.world_daily,
    "epi_fatality_daily": mortality.fatality_daily,
    "epi_fatality_location": mortality.fatality_of_location,
    "epi_infected_daily": mortality.infected_daily,
    "epi_continent_totals": mortality.continent_totals,
    "epi_income_totals": mortality.income_totals,
}

# These reports only need the latest date, so the job filters once and shares the result.
LATEST_DAY_REPORTS = {
    "epi_fatality_ranking": mortality.fatality_ranking,
    "epi_infected_ranking": mortality.infected_ranking,
    "epi_mortality_ranking": mortality.mortality_ranking,
    "epi_death_count_ranking": mortality.death_count_ranking,
    "epi_population_impact": mortality.population_impact,
}

VIEWS = {
    "epi_view_vaccinated": vaccination.running_doses,
    "epi_view_age_mortality": vaccination.age_mortality,
    "epi_view_matching_locations": vaccination.matching_coverage,
    "epi_view_countries": vaccination.country_coverage,
}

# Reports exported as CSV for the dashboard, mapped to their dashboard extract number.
EXTRACTS = {
    "epi_global_totals": 1,
    "epi_continent_totals": 2,
    "epi_population_impact": 3,
    "epi_infected_daily": 4,
}


def publish_view(name: str, deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Create or replace one of the ``VIEWS`` over the typed panels and return it as a DataFrame."""
    return replace_view(name, VIEWS[name](deaths, vaccinations))


def publish_views(
    deaths: DataFrame,
    vaccinations: DataFrame,
    location_text: str = vaccination.LOCATION_SUBSTRING,
) -> dict[str, DataFrame]:
    """Create or replace all views. Call this at startup in sessions that serve dashboards."""
    build_matching_view = partial(vaccination.matching_coverage, text=location_text)
    builders = VIEWS | {"epi_view_matching_locations": build_matching_view}
    return {
        name: replace_view(name, build(deaths, vaccinations))
        for name, build in builders.items()
    }


def run_reports(
    spark: SparkSession,
    deaths: str,
    vaccinations: str,
    output: str,
    source_format: str = "parquet",
    database: str | None = None,
    location_text: str = vaccination.LOCATION_SUBSTRING,
) -> DataFrame:
    """Write all epidemic reports, export the dashboard extracts and create the views.

    Views are session-scoped. If ``database`` is set, they are also published there as permanent
    views over the inputs (or over a stored copy for CSV inputs). ``location_text`` is the substring
    used to match locations. Returns the manifest: ``report``, ``n_rows`` and ``extract_no``.
    """
    deaths_df = panels.cast_panel_types(DEATHS.read(spark, deaths, source_format))
    vaccinations_df = panels.cast_panel_types(
        VACCINATIONS.read(spark, vaccinations, source_format)
    )
    if source_format == "csv":
        # Each report reads only a few columns, so stage a columnar copy to allow column pruning.
        deaths_df, vaccinations_df = write_scratch_table(
            deaths_df, "deaths"
        ), write_scratch_table(vaccinations_df, "vaccinations")
    builders = _report_builders(deaths_df, vaccinations_df)

    with OutputFolder(spark, output).commit() as run:
        reports = run.write_all(builders)

        def write_vaccination_ranking() -> DataFrame:
            staged_df = vaccination.stage_doses(reports["epi_vaccinations_per_person"])
            return run.write(
                "epi_vaccination_ranking",
                vaccination.rank_by_doses_per_person(staged_df),
            )

        def export_csv(name: str) -> None:
            # Recompute the report because reading it back would not preserve its sort order.
            write_csv(builders[name](), run.location(f"extract_{EXTRACTS[name]}"))

        export_tasks = {name: partial(export_csv, name) for name in EXTRACTS}
        results = run_concurrently(
            spark, {"ranking": write_vaccination_ranking, **export_tasks}
        )
        reports["epi_vaccination_ranking"] = results["ranking"]

        reports |= publish_views(deaths_df, vaccinations_df, location_text)
        manifest_df = run.write("manifest", _build_manifest(reports))
        tables = [deaths, vaccinations]
        if database is not None and source_format == "csv":
            copies = run.write_all(
                {"deaths": lambda: deaths_df, "vaccinations": lambda: vaccinations_df}
            )
            tables = list(map(run.location, copies))

    if database is not None:
        if source_format != "table":
            tables = [parquet_relation(spark, path) for path in tables]
        views.publish(spark, *tables, database, location_text)
    return manifest_df


def _report_builders(
    deaths_df: DataFrame, vaccinations_df: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the reports that depend only on the typed panels, slowest first."""
    latest_df = checkpoint(panels.filter_latest_date(deaths_df))

    def build_doses_per_person() -> DataFrame:
        return vaccination.add_doses_per_person(
            vaccination.running_doses(deaths_df, vaccinations_df)
        )

    return {
        "epi_vaccinations_per_person": build_doses_per_person,
        "epi_joined_panel": partial(pairing.joined, deaths_df, vaccinations_df),
        **{
            name: partial(build, latest_df)
            for name, build in LATEST_DAY_REPORTS.items()
        },
        **{name: partial(build, deaths_df) for name, build in PANEL_REPORTS.items()},
        "epi_location_vaccinations": partial(
            vaccination.location_history, vaccinations_df
        ),
    }


def _build_manifest(reports: dict[str, DataFrame]) -> DataFrame:
    manifest_df = union_by_name(
        df.agg(
            lit(name).alias("report"),
            count("*").alias("n_rows"),
            lit(EXTRACTS.get(name)).cast("int").alias("extract_no"),
        )
        for name, df in reports.items()
    )
    return manifest_df.hint("rebalance")


def apply_revisions(
    spark: SparkSession,
    deaths: str,
    revisions: str,
    output: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Apply revisions to the stored deaths panel and return it, creating it on the first run."""
    panel = RevisedPanel(spark, output)
    if not panel.exists():
        panel.create(DEATHS.read(spark, deaths, source_format))
    panel.revise(REVISIONS.read(spark, revisions, source_format))
    return panel.read()


def repair_panel(
    spark: SparkSession, deaths: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Write a ``panel`` with one row per location and date, and null-key rows to ``quarantine``."""
    raw_df = DEATHS.read(spark, deaths, source_format)
    with OutputFolder(spark, output).commit() as run:
        outputs = run.write_all(
            {
                "panel": partial(repair.repaired, panels.cast_panel_types(raw_df)),
                "quarantine": partial(raw_df.where, ~all_present(*panels.PANEL_KEY)),
            }
        )
    return outputs["panel"]
