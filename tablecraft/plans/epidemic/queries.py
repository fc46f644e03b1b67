"""Epidemic queries that run against a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tablecraft.operators.ordering import sort_rows
from tablecraft.operators.panels import latest
from tablecraft.operators.reshaping import union_by_name
from tablecraft.plans.epidemic import (
    checks,
    job,
    mortality,
    pairing,
    panels,
    vaccination,
    views,
)
from tablecraft.scratch import make_scratch_path
from tablecraft.sources.inputs import DEATHS, REVISIONS, VACCINATIONS
from tablecraft.sources.relations import replace_base_table


def _deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.cast_panel_types(DEATHS.load(spark, data_dir))


def _load_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.cast_panel_types(VACCINATIONS.load(spark, data_dir))


def _load_panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _deaths(spark, data_dir), _load_vaccinations(spark, data_dir)


def reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full reporting job and return the row count of each output."""
    input_paths = DEATHS.path_in(data_dir), VACCINATIONS.path_in(data_dir)
    return job.run_reports(spark, *input_paths, make_scratch_path(spark, "epidemic"))


def revised_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deaths panel, upsert all revisions and read it back."""
    input_paths = DEATHS.path_in(data_dir), REVISIONS.path_in(data_dir)
    return job.apply_revisions(spark, *input_paths, make_scratch_path(spark, "panel"))


def repaired_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deaths panel, deduplicated and forward-filled to its latest date."""
    return job.repair_panel(
        spark, DEATHS.path_in(data_dir), make_scratch_path(spark, "repair")
    )


def live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the persistent views and summarize them before and after loading the latest date."""
    is_latest_date = (
        col("date") >= latest(DEATHS.load(spark, data_dir), "date")
    ).eqNullSafe(True)
    tables = {
        f"default.stored_{source.name}": source.load(spark, data_dir).select(
            source.schema.names
        )
        for source in (DEATHS, VACCINATIONS)
    }
    for name, df in tables.items():
        replace_base_table(
            name, df.filter(~is_latest_date), make_scratch_path(spark, "panel")
        )
    views.publish(spark, *tables)
    dashboard_session = spark.newSession()

    def snapshot_summary(stage: str) -> DataFrame:
        summary = views.summarize_views(dashboard_session).select(
            lit(stage).alias("stage"), "*"
        )
        return spark.createDataFrame(summary.toArrow())

    initial_summary = snapshot_summary("published")
    for name, df in tables.items():
        df.filter(is_latest_date).write.insertInto(name)
    return union_by_name([initial_summary, snapshot_summary("extended")])


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed deaths panel, sorted by location and date."""
    return mortality.sorted_panel(_deaths(spark, data_dir))


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the deaths panel to its latest date."""
    return panels.filter_latest_date(_deaths(spark, data_dir))


def panel_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each location for data quality issues that would distort the reports."""
    return checks.check_panel_quality(
        DEATHS.load(spark, data_dir), VACCINATIONS.load(spark, data_dir)
    )


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global total cases, total deaths and the case fatality rate."""
    return mortality.global_totals(_deaths(spark, data_dir))


def world_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global cases, deaths and case fatality rates by date."""
    return mortality.world_daily(_deaths(spark, data_dir))


def country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case and death counts per country."""
    return mortality.country_daily(_deaths(spark, data_dir))


def fatality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and the case fatality rate (%) per country."""
    return mortality.fatality_daily(_deaths(spark, data_dir))


def fatality_of_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case fatality rate (%) over time for the default location."""
    return mortality.fatality_of_location(_deaths(spark, data_dir))


def fatality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by case fatality rate."""
    return mortality.fatality_ranking(_deaths(spark, data_dir))


def population_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's cases and deaths as percentages of its population."""
    return mortality.population_impact(_deaths(spark, data_dir))


def infected_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative cases as a percentage of population, by country and date."""
    return mortality.infected_daily(_deaths(spark, data_dir))


def infected_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by cases as a percentage of population."""
    return mortality.infected_ranking(_deaths(spark, data_dir))


def mortality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by mortality rate (deaths as a percentage of population)."""
    return mortality.mortality_ranking(_deaths(spark, data_dir))


def death_count_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by total recorded deaths."""
    return mortality.death_count_ranking(_deaths(spark, data_dir))


def continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total infections and deaths per continent."""
    return mortality.continent_totals(_deaths(spark, data_dir))


def income_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total infections and deaths per income level."""
    return mortality.income_totals(_deaths(spark, data_dir))


def location_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vaccination history of the default location."""
    return vaccination.location_history(_load_vaccinations(spark, data_dir))


def joined_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the deaths and vaccinations panels on location and date."""
    return pairing.joined(*_load_panels(spark, data_dir))


def running_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's running total of doses."""
    return vaccination.running_doses(*_load_panels(spark, data_dir)).drop("continent")


def doses_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's running total of doses, both absolute and per person."""
    return vaccination.add_doses_per_person(running_doses(spark, data_dir))


def staged_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table of running dose totals and read it back."""
    return vaccination.stage_doses(running_doses(spark, data_dir))


def dose_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by doses per person using the staging table."""
    return vaccination.rank_by_doses_per_person(staged_doses(spark, data_dir))


def vaccinated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view of running dose totals."""
    return job.publish_view("epi_view_vaccinated", *_load_panels(spark, data_dir))


def age_mortality_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the age and mortality view, sorted by descending mortality rate."""
    view = job.publish_view("epi_view_age_mortality", *_load_panels(spark, data_dir))
    return sort_rows(view, desc(mortality.DEATH_PERCENTAGE_COLUMN))


def matching_coverage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the coverage view for locations matching the default substring."""
    return job.publish_view(
        "epi_view_matching_locations", *_load_panels(spark, data_dir)
    )


def country_coverage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the coverage view for all countries."""
    return job.publish_view("epi_view_countries", *_load_panels(spark, data_dir))


def age_mortality_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of mortality rate on each age measure."""
    return vaccination.fit_age_mortality(
        vaccination.age_mortality(*_load_panels(spark, data_dir))
    )
