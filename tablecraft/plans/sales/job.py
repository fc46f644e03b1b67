"""Sales job entry points: merge store files, clean and load order lines, and build reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tablecraft.files import Location
from tablecraft.functions.dates import SHORT_TIMESTAMP_FORMAT
from tablecraft.operators.aggregates import total
from tablecraft.operators.baskets import item_columns
from tablecraft.operators.joins import broadcast_if_small, lookup_join
from tablecraft.operators.reshaping import union_by_name
from tablecraft.plans.sales import cleaning, offers, reports, together
from tablecraft.sources.csv_files import read_csv, write_csv
from tablecraft.sources.csv_lines import CsvFiles, read_lines
from tablecraft.sources.inputs import ORDER_CSV_LINES, ORDER_LINES
from tablecraft.sources.outputs import Commit, OutputFolder, run_concurrently
from tablecraft.sources.tables import conform

logger = logging.getLogger(__name__)

BREAKDOWNS = ("month", "city", "hour", "product")
COMBINATION_SIZES = {"triple": 3, "pair": 2}


def read_order_files(
    spark: SparkSession, source: str, source_format: str = "csv"
) -> CsvFiles:
    """Read a folder of CSV files or, for any other format, a table of raw CSV lines."""
    if source_format == "csv":
        return CsvFiles.from_lines(read_lines(spark, source))
    return CsvFiles.from_lines(ORDER_CSV_LINES.read(spark, source, source_format))


def merge_files(
    spark: SparkSession, source: str, output: str, source_format: str = "csv"
) -> DataFrame:
    """Merge order files into the ``merged`` CSV dataset and write bad lines to ``quarantine``."""
    with _validate_output_folder(spark, source, output).commit() as commit:
        return _merge(commit, read_order_files(spark, source, source_format))


def run_cleaning(
    spark: SparkSession,
    lines: str,
    output: str,
    source_format: str = "parquet",
    date_format: str = SHORT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Clean merged order lines and write them to the ``lines`` table."""
    raw_df = ORDER_LINES.read(spark, lines, source_format)
    with OutputFolder(spark, output).commit() as commit:
        return commit.write(
            "lines", cleaning.clean(raw_df, date_format).drop("source_file")
        )


def list_unparsed(
    spark: SparkSession,
    lines: str,
    output: str,
    source_format: str = "parquet",
    date_format: str = SHORT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Write the values that become null when cleaned with ``date_format`` to ``unparsed``."""
    raw_df = ORDER_LINES.read(spark, lines, source_format)
    with OutputFolder(spark, output).commit() as commit:
        return commit.write(
            "unparsed", cleaning.find_unparsed_values(raw_df, date_format)
        )


def run_reports(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "csv",
    date_format: str = SHORT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Merge and clean order files, then write all sales reports.

    Returns the breakdowns and the top combinations as a single long-format DataFrame.
    """
    with _validate_output_folder(spark, source, output).commit() as commit:
        merged_df = _merge(commit, read_order_files(spark, source, source_format))
        lines = commit.write_all(
            {
                "lines": partial(cleaning.clean, merged_df, date_format),
                "incomplete_rows": partial(cleaning.incomplete_rows, merged_df),
            }
        )["lines"]
        baskets = together.build_order_baskets(lines)
        outputs = commit.write_all(
            {
                **{
                    name: partial(
                        baskets.top_combinations, size, together.TOP_COMBINATIONS
                    )
                    for name, size in COMBINATION_SIZES.items()
                },
                **{key: partial(reports.totals_by, lines, key) for key in BREAKDOWNS},
                "price_list": partial(reports.price_vs_quantity, lines),
                "baskets": partial(together.product_lists, baskets),
            }
        )
    label_columns = {
        name: item_columns(size) for name, size in COMBINATION_SIZES.items()
    }
    label_columns |= {key: [key] for key in BREAKDOWNS}
    return union_by_name(
        _to_long_format(name, outputs[name], columns)
        for name, columns in label_columns.items()
    )


def _validate_output_folder(
    spark: SparkSession, source: str, output: str
) -> OutputFolder:
    """Return the output folder; raise if it is inside the source, where a rerun would ingest it."""
    if Location(spark, source).contains(Location(spark, output)):
        raise ValueError(f"the output {output} lies inside the source {source}")
    return OutputFolder(spark, output)


def _merge(commit: Commit, files: CsvFiles) -> DataFrame:
    valid_df = files.align(cleaning.ORDER_HEADERS)
    run_concurrently(
        commit.spark,
        {
            "merged": partial(write_csv, valid_df, commit.location("merged")),
            "quarantine": partial(commit.write, "quarantine", files.set_aside()),
        },
    )
    return conform(
        read_csv(commit.spark, commit.location("merged"), multiline=False),
        ORDER_LINES.schema,
    )


def _to_long_format(
    name: str, report_df: DataFrame, label_columns: list[str]
) -> DataFrame:
    label_exprs = [
        col(column).cast("string").alias(f"label_{index}")
        for index, column in enumerate(label_columns, 1)
    ]
    return report_df.select(
        lit(name).alias("report"),
        *label_exprs,
        *report_df.drop("rank", *label_columns).columns,
    )


def append_files(
    spark: SparkSession,
    lines: str,
    output: str,
    source_format: str = "parquet",
    date_format: str = SHORT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Incrementally load a batch's new files into the sales table and return the load ledger."""
    batch_df = ORDER_LINES.read(spark, lines, source_format)
    return ingest_batch(batch_df, OutputFolder(spark, output), date_format)


def ingest_batch(
    batch_df: DataFrame,
    output_folder: OutputFolder,
    date_format: str = SHORT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Clean a batch of complete raw files, append them to ``lines`` and record them in ``ledger``.

    Files already in the ledger are skipped. Lines and ledger entries are committed atomically, so
    an interrupted run can neither lose a file nor load it twice. Returns the full ledger.
    """
    if output_folder.current():
        ingested_files_df = broadcast_if_small(
            output_folder.read("ledger").select("source_file")
        )
        batch_df = lookup_join(
            batch_df, ingested_files_df, ["source_file"], "left_anti"
        )

    raw_stats_df = batch_df.groupBy("source_file").agg(
        count("*").alias("n_raw"),
        count_if(cleaning.is_blank()).alias("n_blank"),
        count_if(cleaning.is_header()).alias("n_header"),
    )
    with output_folder.commit(full=False) as commit:
        loaded_stats_df = (
            commit.write("lines", cleaning.clean_and_flag(batch_df, date_format))
            .groupBy("source_file")
            .agg(
                count("*").alias("n_loaded"),
                count_if("unparsed").alias("n_unparsed"),
                total("revenue"),
            )
        )
        metrics = ["n_raw", "n_blank", "n_header", "n_loaded", "n_unparsed", "revenue"]
        commit.write(
            "ledger",
            union_by_name([raw_stats_df, loaded_stats_df])
            .groupBy("source_file")
            .agg(*map(total, metrics)),
        )
    return output_folder.read("ledger")


def run_recommendations(
    spark: SparkSession,
    lines: str,
    output: str,
    source_format: str = "parquet",
    seed: int = offers.SEED,
) -> DataFrame:
    """Write recommendations to ``offers`` and the model and baseline hit counts to ``hits``."""
    parsed_df = cleaning.parse_lines(ORDER_LINES.read(spark, lines, source_format))
    result = offers.recommend(parsed_df, seed=seed)
    with OutputFolder(spark, output).commit() as commit:
        outputs = commit.write_all(
            {"offers": lambda: result.offers, "hits": lambda: result.hits}
        )
    logger.info("hits on later purchases: %s", dict(outputs["hits"].collect()))
    return outputs["offers"]
