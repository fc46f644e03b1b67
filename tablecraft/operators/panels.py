"""Operators for panel data: tables of multiple daily time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(df: DataFrame, date_col: str) -> Column:
    """Return the latest date in the whole table as a scalar subquery."""
    return df.select(F.max(date_col)).scalar()
