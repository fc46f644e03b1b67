"""Persistent catalog views for the dashboard, defined over the raw panel tables.

The views are not materialized, so queries from any session read the current table contents. A
session that has already read a view must refresh it, because Spark caches table file listings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DoubleType, StructField

from tablecraft.functions.numbers import DECIMAL_PATTERN
from tablecraft.operators.joins import get_shuffle_partitions
from tablecraft.operators.reshaping import union_by_name
from tablecraft.plans.epidemic.mortality import DEATH_PERCENTAGE_COLUMN
from tablecraft.plans.epidemic.pairing import build_join_sql
from tablecraft.plans.epidemic.panels import DEATH_COUNT_COLUMNS, DOSE_COUNT_COLUMNS
from tablecraft.plans.epidemic.vaccination import AGE_MEASURES, LOCATION_SUBSTRING
from tablecraft.sources.inputs import DEATHS, VACCINATIONS
from tablecraft.sources.relations import quote_string_literal
from tablecraft.sources.tables import Source

# Maps each view to the measure column used to check its freshness.
VIEW_MEASURES = {
    "epi_view_vaccinated": "total_vaccinations",
    "epi_view_age_mortality": "total_deaths",
    "epi_view_matching_locations": "total_deaths",
    "epi_view_countries": "total_deaths",
}


def publish(
    spark: SparkSession,
    deaths: str,
    vaccinations: str,
    database: str = "default",
    location_text: str = LOCATION_SUBSTRING,
) -> DataFrame:
    """Create or replace the four persistent views over two catalog tables and return a summary.

    The tables must have the column names declared in the source schemas. ``location_text`` is the
    substring used to filter the matching-locations view.
    """
    deaths_sql = _cast_panel_sql(deaths, DEATHS)
    vaccinations_sql = _cast_panel_sql(vaccinations, VACCINATIONS)

    def build_view_sql(
        columns: str,
        deaths_filter: str,
        shared_filter: str = "true",
        with_totals: bool = False,
    ) -> str:
        subqueries = (
            f"(SELECT * FROM {deaths_sql} WHERE {deaths_filter} AND {shared_filter})",
            f"(SELECT * FROM {vaccinations_sql} WHERE {shared_filter})",
        )
        return f"SELECT {columns} FROM ({build_join_sql(*subqueries, get_shuffle_partitions(spark), with_totals)})"

    is_country = "continent IS NOT NULL"
    coverage_columns = f"""location, date, population, total_cases, total_deaths,
        {_percentage_sql("total_deaths", "total_cases")} AS death_percentage, {", ".join(DOSE_COUNT_COLUMNS)},
        {_percentage_sql("people_vaccinated", "population")} AS percent_vaccinated,
        {_percentage_sql("people_fully_vaccinated", "population")} AS percent_fully_vaccinated"""
    age_mortality_columns = f"""location, population, total_deaths,
        {_percentage_sql("total_deaths", "population")} AS {DEATH_PERCENTAGE_COLUMN}, {", ".join(AGE_MEASURES)}"""
    dose_columns = (
        "continent, location, date, population, new_vaccinations, total_vaccinations"
    )
    is_latest_date = f"date = (SELECT max(date) FROM {deaths_sql})"
    matches_location = f"contains(location, {quote_string_literal(location_text)})"
    definitions = {
        "epi_view_vaccinated": build_view_sql(
            dose_columns, is_country, with_totals=True
        ),
        "epi_view_age_mortality": build_view_sql(
            age_mortality_columns, is_country, is_latest_date
        ),
        "epi_view_matching_locations": build_view_sql(
            coverage_columns, "true", matches_location
        ),
        "epi_view_countries": build_view_sql(coverage_columns, is_country),
    }
    for name, definition in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition}")
    return summarize_views(spark, database)


def summarize_views(spark: SparkSession, database: str = "default") -> DataFrame:
    """Refresh each view and return its row count and its measure's non-null count and sum."""

    def summarize_view(name: str, measure: str) -> DataFrame:
        spark.catalog.refreshTable(f"{database}.{name}")
        return spark.table(f"{database}.{name}").agg(
            lit(name).alias("view_name"),
            count("*").alias("n_rows"),
            count(measure).alias("n_values"),
            F.sum(col(measure).cast("decimal(28,0)")).alias("measure_sum"),
        )

    return union_by_name(
        summarize_view(name, measure) for name, measure in VIEW_MEASURES.items()
    )


def _cast_panel_sql(table: str, source: Source) -> str:
    """Build the SQL equivalent of ``panels.cast_panel_types``."""

    def cast_field_sql(field: StructField) -> str:
        cast_expr = f"try_cast({field.name} AS {field.dataType.simpleString()})"
        if field.name in DEATH_COUNT_COLUMNS + DOSE_COUNT_COLUMNS:
            integer_part = f"try_cast(substring_index({cast_expr}, '.', 1) AS BIGINT)"
            from_string = f"if({cast_expr} RLIKE {quote_string_literal(DECIMAL_PATTERN)}, {integer_part}, NULL)"
            from_number = f"try_cast({field.name} AS BIGINT)"
            return f"if(typeof({field.name}) = 'string', {from_string}, {from_number})"
        return (
            f"nanvl({cast_expr}, NULL)" if field.dataType == DoubleType() else cast_expr
        )

    columns = ", ".join(
        f"{cast_field_sql(field)} AS {field.name}" for field in source.schema
    )
    return f"(SELECT {columns} FROM {table})"


def _percentage_sql(numerator: str, denominator: str) -> str:
    return f"try_divide({numerator} * 100d, {denominator})"
