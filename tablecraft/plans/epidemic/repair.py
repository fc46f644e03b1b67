"""Deduplicate and gap-fill the deaths panel to exactly one row per location and date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    try_subtract,
    when,
)

from tablecraft.functions.nulls import all_present
from tablecraft.operators.panels import latest
from tablecraft.plans.epidemic.panels import PANEL_KEY

_FORWARD_FILL_COLUMNS = ("continent", "population", "total_cases", "total_deaths")


def repaired(panel: DataFrame) -> DataFrame:
    """Return one row per day for each location, from its first date to the panel's latest date.

    Duplicates are merged by taking the maximum of each column, and missing values are
    forward-filled. Daily counts are recomputed as differences of the repaired totals, and
    ``n_reports`` counts the source rows for each day. Rows with a null location or date are dropped.
    """
    deduplicated = (
        panel.filter(all_present(*PANEL_KEY))
        .groupBy(PANEL_KEY)
        .agg(
            *(F.max(name).alias(name) for name in _FORWARD_FILL_COLUMNS),
            count("*").alias("n_reports")
        )
    )
    # After deduplication, the size of each window partition is bounded by the number of days.
    window = Window.partitionBy("location").orderBy("date")
    filled = deduplicated.withColumns(
        {name: last(name, True).over(window) for name in _FORWARD_FILL_COLUMNS}
    )
    date_ranges = filled.withColumns(
        {
            "new_cases": col("total_cases") - lag("total_cases").over(window),
            "new_deaths": try_subtract(
                "total_deaths", lag("total_deaths").over(window)
            ),
            "until": coalesce(
                date_sub(lead("date").over(window), 1), latest(panel, "date")
            ),
        }
    )

    def fill_gaps(name: str, fill_value: Column) -> Column:
        return (
            when(col("day") == col("date"), col(name)).otherwise(fill_value).alias(name)
        )

    return date_ranges.withColumn("day", explode(sequence("date", "until"))).select(
        "location",
        col("day").alias("date"),
        "continent",
        "population",
        fill_gaps("new_cases", col("total_cases") * 0),
        "total_cases",
        fill_gaps("new_deaths", col("total_deaths") * 0),
        "total_deaths",
        fill_gaps("n_reports", lit(0)),
    )
