"""Streaming sales metrics computed from raw order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from tablecraft.functions.dates import truncate_to_hour
from tablecraft.functions.nulls import all_present
from tablecraft.operators.aggregates import select_complete_rows
from tablecraft.operators.baskets import Baskets
from tablecraft.plans.sales.cleaning import parse_lines
from tablecraft.plans.sales.reports import AMOUNT_COLUMNS, sum_amounts
from tablecraft.scratch import checkpoint
from tablecraft.sources.incremental import (
    BATCH_NO,
    CounterTable,
    IncrementalTable,
    KeyedTable,
)
from tablecraft.sources.inputs import ORDER_LINES
from tablecraft.streaming.live import LiveTable

_CITY_HOUR_KEY = ["city", "hour_start"]


class HourlyRevenue(LiveTable):
    """Line count, units and revenue per city and hour; state grows per group, not per line."""

    sources = (ORDER_LINES,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path, KeyedTable(spark, f"{path}/totals", _CITY_HOUR_KEY))

    def changes(self, order_lines: DataFrame) -> DataFrame:
        lines = parse_lines(order_lines).withColumn(
            "hour_start", truncate_to_hour("order_date")
        )
        return (
            select_complete_rows(lines, _CITY_HOUR_KEY, AMOUNT_COLUMNS)
            .groupBy(_CITY_HOUR_KEY)
            .agg(count("*").alias("n_lines"), *sum_amounts())
        )


class PairCounts(LiveTable):
    """Counts of (earlier, later) product pairs within an order, even if it spans batches.

    Earlier lines are persisted to a table because one very large order would overflow per-order
    streaming state. Each batch adds the pairs that include at least one of its lines.
    """

    sources = (ORDER_LINES,)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path, IncrementalTable(spark, f"{path}/lines", ["order_id"]))
        self._counts = CounterTable(spark, f"{path}/counts")

    def changes(self, order_lines: DataFrame) -> DataFrame:
        lines = parse_lines(order_lines).filter(all_present("order_id", "product"))
        return lines.select("order_id", "line_pos", "product")

    def refresh(self, batch_no: int) -> None:
        order_ids = self._received.newest().select("order_id")
        affected_lines = checkpoint(self._received.changes(matching=order_ids))
        item = struct("product", (col(BATCH_NO) == batch_no).alias("is_new"))
        new_pair_counts = (
            Baskets.from_lines(affected_lines, "order_id", "line_pos", item)
            .pair_counts_involving(lambda line: line["is_new"])
            .withColumns(
                {name: col(f"{name}.product") for name in ("item_1", "item_2")}
            )
        )
        self._counts.append(new_pair_counts, batch_no)

    def read(self) -> DataFrame:
        return self._counts.read()
