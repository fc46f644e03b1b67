"""Per-location data quality checks for the assumptions the reports make about the panels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    last,
    lit,
    when,
    zeroifnull,
)

from tablecraft.functions.nulls import count_nulls
from tablecraft.functions.numbers import nan_to_null, parse_whole
from tablecraft.operators.panels import latest
from tablecraft.operators.reshaping import union_by_name
from tablecraft.plans.epidemic.panels import DEATH_COUNT_COLUMNS, PANEL_KEY


def check_panel_quality(
    raw_deaths_df: DataFrame, vaccinations_df: DataFrame
) -> DataFrame:
    """Compute data quality metrics for each location.

    Checks for unparseable counts, duplicate and missing dates, decreasing cumulative totals and
    dates present in only one panel. Both panels are first aggregated to one row per location and
    date in a single shuffle, so later steps are bounded by the number of dates per location.
    """
    has_parse_error = count_nulls(*map(parse_whole, DEATH_COUNT_COLUMNS)) > count_nulls(
        *DEATH_COUNT_COLUMNS
    )
    reports_df = raw_deaths_df.select(
        *PANEL_KEY,
        has_parse_error.alias("unreadable"),
        nan_to_null("total_cases").alias("total")
    )
    vaccination_keys_df = vaccinations_df.select(
        *PANEL_KEY, lit(True).alias("vaccinated")
    )
    has_date = isnotnull("date")
    daily_df = (
        union_by_name([reports_df, vaccination_keys_df])
        .filter(isnotnull("location"))
        .groupBy(PANEL_KEY)
        .agg(
            count("unreadable").alias("n_rows"),
            count_if("unreadable").alias("n_bad_counts"),
            F.max(when(has_date, col("total"))).alias("total"),
            (count("vaccinated") > 0).alias("vaccinated"),
        )
    )

    preceding_window = (
        Window.partitionBy("location")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_report = has_date & (col("n_rows") > 0)
    report_date = when(has_report, col("date"))
    expected_days = datediff(F.max(report_date), F.min(report_date)) + 1
    return (
        daily_df.withColumn(
            "previous_total", last("total", ignorenulls=True).over(preceding_window)
        )
        .groupBy("location")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_bad_counts").alias("n_bad_counts"),
            count_if(has_date & (col("n_rows") > 1)).alias("n_repeated_dates"),
            zeroifnull(expected_days - count(report_date)).alias("n_missing_days"),
            count_if(col("total") < col("previous_total")).alias("n_falling_totals"),
            count_if(has_report & ~col("vaccinated")).alias("n_deaths_only"),
            count_if(has_date & ~has_report).alias("n_vaccinations_only"),
            F.max(report_date).alias("last_report"),
        )
        .withColumn(
            "reports_latest", col("last_report") == latest(raw_deaths_df, "date")
        )
        .fillna({"reports_latest": False})
        .drop("last_report")
    )
