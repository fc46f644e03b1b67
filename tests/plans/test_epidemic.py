import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import date_from_unix_date, lit, max_by

from tablecraft.plans.epidemic import (
    job,
    mortality,
    panels,
    queries,
    sql,
    vaccination,
    views,
)
from tablecraft.plans.epidemic.revisions import RevisedPanel
from tablecraft.sources.csv_files import read_csv
from tablecraft.sources.inputs import DEATHS, REVISIONS, VACCINATIONS
from tablecraft.sources.outputs import OutputFolder
from tablecraft.sources.relations import (
    parquet_relation,
    replace_base_table,
    quote_string_literal,
)
from tests.support import (
    assert_matches_sql,
    assert_ordered,
    assert_same_rows,
    named_params,
    collect_rows,
    stopping_before_commit,
)

REFERENCE_SQL = {
    queries.repaired_panel: sql.REPAIRED_PANEL,
    queries.live_views: sql.LIVE_VIEW_SUMMARIES,
    queries.revised_panel: sql.REVISED_PANEL,
    queries.panel: sql.PANEL,
    queries.latest_day: sql.LATEST_DAY,
    queries.panel_checks: sql.PANEL_CHECKS,
    queries.global_totals: sql.GLOBAL_TOTALS,
    queries.world_daily: sql.WORLD_DAILY,
    queries.country_daily: sql.COUNTRY_DAILY,
    queries.fatality_daily: sql.FATALITY_DAILY,
    queries.fatality_of_location: sql.LOCATION_FATALITY,
    queries.fatality_ranking: sql.FATALITY_RANKING,
    queries.population_impact: sql.POPULATION_IMPACT,
    queries.infected_daily: sql.INFECTED_DAILY,
    queries.infected_ranking: sql.INFECTED_RANKING,
    queries.mortality_ranking: sql.MORTALITY_RANKING,
    queries.death_count_ranking: sql.DEATH_COUNT_RANKING,
    queries.continent_totals: sql.CONTINENT_TOTALS,
    queries.income_totals: sql.INCOME_TOTALS,
    queries.location_vaccinations: sql.LOCATION_VACCINATIONS,
    queries.joined_panel: sql.JOINED_PANEL,
    queries.running_doses: sql.RUNNING_DOSES,
    queries.doses_per_person: sql.DOSES_PER_PERSON,
    queries.staged_doses: sql.STAGED_DOSES,
    queries.dose_ranking: sql.DOSE_RANKING,
    queries.vaccinated_view: sql.VACCINATED_VIEW,
    queries.age_mortality_view: sql.AGE_MORTALITY_VIEW,
    queries.matching_coverage_view: sql.MATCHING_COVERAGE_VIEW,
    queries.country_coverage_view: sql.COUNTRY_COVERAGE_VIEW,
    queries.age_mortality_fit: sql.AGE_MORTALITY_FIT,
    queries.reports_run: sql.REPORT_ROW_COUNTS,
}

SORT_ORDERS = {
    queries.panel: ["location", "date"],
    queries.world_daily: ["date"],
    queries.fatality_daily: ["location", "date"],
    queries.fatality_of_location: ["date"],
    queries.population_impact: ["location"],
    queries.infected_daily: ["percent_of_population_infected DESC"],
    queries.mortality_ranking: ["rank"],
    queries.fatality_ranking: ["rank"],
    queries.infected_ranking: ["rank"],
    queries.death_count_ranking: ["rank"],
    queries.dose_ranking: ["rank"],
    queries.continent_totals: ["total_deaths DESC"],
    queries.age_mortality_view: ["population_dead_from_covid_percentage DESC"],
}


@pytest.mark.parametrize(("query", "statement"), named_params(REFERENCE_SQL))
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize(("query", "order"), named_params(SORT_ORDERS))
def test_reports_are_ordered(spark, awkward_dir, query, order):
    assert_ordered(query(spark, awkward_dir), order)


def test_income_bands_are_ordered(spark, sample_dir):
    assert_ordered(queries.income_totals(spark, sample_dir), ["deaths DESC"])


def test_permanent_views_match_temp_view_rows_and_types(spark, awkward_dir):
    tables = [
        parquet_relation(spark, source.path_in(awkward_dir))
        for source in (DEATHS, VACCINATIONS)
    ]
    views.publish(spark, *tables)
    statements = {
        "epi_view_vaccinated": sql.VACCINATED_VIEW,
        "epi_view_age_mortality": sql.AGE_MORTALITY_VIEW,
        "epi_view_matching_locations": sql.MATCHING_COVERAGE_VIEW,
        "epi_view_countries": sql.COUNTRY_COVERAGE_VIEW,
    }
    for name, statement in statements.items():
        assert_matches_sql(
            spark.newSession().table(f"default.{name}"), statement, awkward_dir
        )


def test_views_reflect_rows_appended_to_long_history(spark, tmp_path):
    location = "it's \\ ${spark.app.name} 100%"
    assert spark.sql(f"SELECT {quote_string_literal(location)}").first()[0] == location
    overrides = {"location": lit(location), "date": date_from_unix_date("id")}

    def create_daily_df(source, start, end):
        columns = (
            overrides.get(f.name, lit(1)).cast(f.dataType).alias(f.name)
            for f in source.schema
        )
        return spark.range(start, end).select(*columns)

    tables = {"long_deaths": DEATHS, "long_doses": VACCINATIONS}
    for table, source in tables.items():
        replace_base_table(
            table, create_daily_df(source, 0, 10_001), f"{tmp_path}/{table}"
        )
    job.publish_view(
        "epi_view_vaccinated",
        *(panels.cast_panel_types(spark.table(table)) for table in tables),
    )
    views.publish(spark, *tables, location_text=location[2:])
    for table, source in tables.items():
        create_daily_df(source, 10_001, 10_002).write.insertInto(table)

    other_session = spark.newSession()
    for view in (
        spark.table("epi_view_vaccinated"),
        other_session.table("epi_view_vaccinated"),
    ):
        assert view.agg(max_by("total_vaccinations", "date")).first()[0] == 10_002
    assert other_session.table("epi_view_matching_locations").count() == 10_002


def test_each_ranking_uses_latest_date_of_its_source_table(spark):
    day1, day2, day3 = (dt.date(2021, 1, day) for day in (1, 2, 3))
    death_rows = [
        ("Stays", day, "Asia", 2.5, 1.0, 100.0, "1", "7") for day in (day1, day2)
    ]
    death_rows += [
        ("Stops", day1, "Asia", 9.0, 1.0, 100.0, "1", "99"),
        ("World", day3, *[None] * 6),
    ]
    deaths_df = panels.cast_panel_types(
        spark.createDataFrame(death_rows, DEATHS.schema)
    )
    dose_rows = [("Stays", day, "3", *[None] * 6) for day in (day1, day2)]
    running_doses_df = vaccination.running_doses(
        deaths_df,
        panels.cast_panel_types(spark.createDataFrame(dose_rows, VACCINATIONS.schema)),
    )

    assert mortality.death_count_ranking(deaths_df).isEmpty()
    assert collect_rows(
        vaccination.rank_by_doses_per_person(vaccination.stage_doses(running_doses_df))
    ) == [("Stays", 3, 6, 2.0, 1)]


def test_rerun_after_failure_does_not_duplicate_outputs(spark, awkward_dir, tmp_path):
    paths = (
        DEATHS.path_in(awkward_dir),
        VACCINATIONS.path_in(awkward_dir),
        f"{tmp_path}/reports",
    )
    with stopping_before_commit("reports"):
        job.run_reports(spark, *paths)
    manifest_df = job.run_reports(spark, *paths, database="default")

    run = OutputFolder(spark, paths[-1]).latest()
    for report, n_rows, extract_no in manifest_df.collect():
        stored_df = spark.table(report) if report in job.VIEWS else run.read(report)
        assert stored_df.count() == n_rows
        if report in job.VIEWS:
            assert spark.newSession().table(f"default.{report}").count() == n_rows
        if extract_no is not None:
            extract_df = read_csv(spark, run.location(f"extract_{extract_no}"))
            assert (extract_df.columns, extract_df.count()) == (
                stored_df.columns,
                n_rows,
            )

    part_files = sorted(Path(run.location("extract_4")).glob("*.csv"))
    infected_pct = pd.concat(map(pd.read_csv, part_files))[
        "percent_of_population_infected"
    ]
    assert len(part_files) > 1
    assert infected_pct.dropna().is_monotonic_decreasing


def test_revise_handles_out_of_order_duplicate_and_retried_batches(
    spark, awkward_dir, tmp_path
):
    revisions = REVISIONS.load(spark, awkward_dir)
    newer_df = revisions.where("revision_id >= 20")
    older_df = revisions.where("revision_id < 20")
    panel = RevisedPanel(spark, f"{tmp_path}/panel", max_deltas=1)
    panel.create(DEATHS.load(spark, awkward_dir))
    with stopping_before_commit("panel"):
        panel.revise(newer_df)
    assert_same_rows(
        panel.read().drop("revision_id"), queries.panel(spark, awkward_dir)
    )

    for batch_df in (newer_df, older_df, older_df):
        panel.revise(batch_df)
    assert_matches_sql(panel.read(), sql.REVISED_PANEL, awkward_dir)
