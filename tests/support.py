"""Test helpers for comparing results and inspecting query plans."""

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tablecraft.files import Location

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(18,0)": "decimal(18,0)",
    "DECIMAL(38,0)": "decimal(38,0)",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Settings that make Spark plan queries on small tables as if the tables were large.
LARGE_SCALE_CONF = {
    BROADCAST_THRESHOLD_KEY: "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def named_params(cases: Mapping[Callable, object]) -> list:
    """Build pytest parameters, using the name of each function or class under test as the ID."""
    return [
        pytest.param(target, value, id=target.__name__)
        for target, value in cases.items()
    ]


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        return connection.sql(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    sql_schema = run_sql(f"DESCRIBE {statement}", data_dir)
    assert df.dtypes == [(name, _SPARK_TYPES[dtype]) for name, dtype, *_ in sql_schema]
    assert_same_rows(df, run_sql(statement, data_dir))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows), _format_row_diff(
        actual_rows, expected_rows
    )
    for row, other in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(other) and all(
            map(_same_value, row, other)
        ), f"{row} != {other}"


def assert_ordered(df: DataFrame, order: list[str]) -> None:
    """Assert that rows are sorted with nulls lowest; any ``name DESC`` reverses the whole order."""
    names = [term.removesuffix(" DESC") for term in order]
    keys = [
        [(row[name] is not None, row[name]) for name in names] for row in df.collect()
    ]
    assert len(keys) > 1
    assert keys == sorted(keys, reverse=names != order)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats last, so rounding errors are unlikely to affect the order."""
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [f"{value + 0.0:.9g}" for value in row if isinstance(value, float)]
    return tuple(value is None for value in row), tuple(non_floats), tuple(floats)


def _same_value(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def _format_row_diff(actual_rows: list[tuple], expected_rows: list[tuple]) -> str:
    actual = Counter(map(_sort_key, actual_rows))
    expected = Counter(map(_sort_key, expected_rows))
    return f"unexpected: {list(actual - expected)[:5]}; missing: {list(expected - actual)[:5]}"


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input rows read across all stages."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes written across all stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def measure_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the shuffle row counts ``(written, read)`` across all stages."""
    stages = list(_run_and_get_stages(spark, action))
    rows_written = sum(stage.shuffleWriteRecords() for stage in stages)
    return rows_written, sum(stage.shuffleReadRecords() for stage in stages)


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> Iterator:
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().last()

    first_stage_id = run_marker_stage() + 1
    action()
    return map(
        context.statusStore().lastStageAttempt,
        range(first_stage_id, run_marker_stage()),
    )


@contextmanager
def stopping_before_commit(folder_name: str, after: int = 0) -> Iterator[None]:
    """Inject a crash just before a commit in ``folder_name`` and assert that the block raises."""
    original_touch = Location.touch
    commit_counter = itertools.count()

    def failing_touch(marker: Location) -> None:
        if (
            Path(marker.uri).parents[1].name == folder_name
            and next(commit_counter) == after
        ):
            raise Stopped("stopped before the commit")
        original_touch(marker)

    with mock.patch.object(Location, "touch", failing_touch), pytest.raises(
        Exception, match="stopped before"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
