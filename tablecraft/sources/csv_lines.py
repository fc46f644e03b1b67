"""Parse CSV files with differing headers from a DataFrame of raw lines.

The DataFrame has ``source_file``, ``line`` and a unique ``line_pos`` that increases within each
file. The first line of a file is its header, and multiline records are not supported. Spark's CSV
reader maps columns by position and silently repairs malformed lines; this module aligns columns
by name and quarantines malformed lines.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    url_decode,
    when,
)

from tablecraft.files import Location
from tablecraft.functions.csv_fields import (
    is_fully_parsed,
    field_value,
    extract_raw_fields,
    unquote,
)
from tablecraft.functions.numbers import infer_narrowest_type
from tablecraft.functions.text import substring_after
from tablecraft.operators.aggregates import select_complete_rows
from tablecraft.operators.joins import broadcast_if_small, lookup_join
from tablecraft.operators.ordering import with_positions
from tablecraft.scratch import checkpoint
from tablecraft.sources.csv_files import check_no_hidden_files

MALFORMED_HEADER = "broken_header"
MALFORMED_QUOTING = "broken_quoting"
TOO_MANY_FIELDS = "too_many_fields"

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as lines, numbered from 1 in path and line order.

    Large files are read in splits. Lines are numbered within each split, and only the per-split
    row counts are shuffled to compute the split offsets.
    """
    check_no_hidden_files(spark, folder)
    # Row IDs depend on scan order, so checkpoint them before deriving anything from them.
    lines = checkpoint(
        spark.read.text(folder, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line"),
        )
    )
    split_key = ["file", "split"]
    split_sizes = lines.groupBy(split_key).agg(
        count("*").alias("n"), F.min("row_id").alias("first_id")
    )
    decoded_path = url_decode(replace("file", lit("+"), lit("%2B")))
    relative_path = substring_after(decoded_path, f"{Location(spark, folder).path}/")
    offsets = with_positions(split_sizes, split_key, weight="n").select(
        *split_key,
        coalesce(relative_path, decoded_path).alias("source_file"),
        (col("weight_before") + 1 - col("first_id")).alias("shift"),
    )
    return lines.join(broadcast_if_small(checkpoint(offsets)), split_key).select(
        (col("row_id") + col("shift")).alias("line_pos"), "source_file", "line"
    )


@dataclass(frozen=True)
class CsvFiles:
    """The parsed ``headers`` (one row per file) and raw ``lines`` of a set of CSV files."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "CsvFiles":
        """Extract each file's header, shuffling only one line per file and task.

        ``names`` is null for a header with malformed quoting, as its field boundaries are unknown.
        """
        first_lines = lines.groupBy("source_file").agg(
            F.min(struct("line_pos", "line")).alias("first")
        )
        header_line = regexp_replace("first.line", f"^{_BYTE_ORDER_MARK}", "")
        fields = extract_raw_fields(header_line)
        headers = first_lines.select(
            "source_file",
            col("first.line_pos").alias("header_pos"),
            when(
                is_fully_parsed(fields, header_line), transform(fields, unquote)
            ).alias("names"),
        )
        return cls(checkpoint(headers), lines)

    def align(self, column_mapping: Mapping[str, str]) -> DataFrame:
        """Parse the valid data lines, mapping header names to columns with ``column_mapping``.

        A duplicate header name resolves to its first occurrence. Missing columns and missing
        trailing fields are null.
        """
        field_indices = [
            array_position("names", header).cast("int") - 1 for header in column_mapping
        ]
        records = self._records(array(*field_indices).alias("places"))
        valid_records = select_complete_rows(
            records.withColumn("places", when(isnull("problem"), col("places"))),
            ["places"],
            ["line_pos", "source_file", "fields"],
        )
        values = [
            field_value(get("fields", col("places")[index])).alias(name)
            for index, name in enumerate(column_mapping.values())
        ]
        return valid_records.select("line_pos", "source_file", *values)

    def set_aside(self) -> DataFrame:
        """Return the non-empty data lines that ``align`` rejects, each with its ``reason``."""
        line_columns = ["line_pos", "source_file", "line"]
        rejected_records = select_complete_rows(
            self._records(), ["problem"], line_columns
        )
        return rejected_records.select(*line_columns, col("problem").alias("reason"))

    def column_types(self) -> DataFrame:
        """Infer the narrowest type and count the missing values for each column of each file."""
        valid_width = when(isnull("problem"), col("width"))
        records = select_complete_rows(
            self._records().withColumn("width", valid_width),
            ["width"],
            ["source_file", "fields"],
        )
        column_stats = (
            records.withColumn("place", explode(sequence(lit(0), col("width") - 1)))
            .withColumn("value", field_value(get("fields", "place")))
            .groupBy("source_file", "place")
            .agg(
                infer_narrowest_type("value").alias("inferred_type"),
                count("*").alias("n_rows"),
                count_if(isnull("value")).alias("n_missing"),
            )
        )
        header_columns = self.headers.select(
            "source_file", posexplode("names").alias("place", "column_name")
        )
        return (
            header_columns.join(column_stats, ["source_file", "place"], "left")
            .fillna({"inferred_type": "string", "n_rows": 0, "n_missing": 0})
            .withColumn("place", col("place") + 1)
            .withColumnRenamed("place", "column_no")
        )

    def _records(self, *layout_columns: Column) -> DataFrame:
        """Split data lines into raw ``fields``, adding the file layout and any parse ``problem``."""
        layouts = self.headers.select(
            "source_file",
            "header_pos",
            array_size("names").alias("width"),
            *layout_columns,
        )
        rejection_reason = (
            when(isnull("width"), MALFORMED_HEADER)
            .when(~is_fully_parsed("fields", "line"), MALFORMED_QUOTING)
            .when(size("fields") > col("width"), TOO_MANY_FIELDS)
        )
        return (
            lookup_join(
                self.lines, broadcast_if_small(layouts), ["source_file"], "inner"
            )
            .filter((col("line_pos") > col("header_pos")) & (col("line") != ""))
            .withColumn("fields", extract_raw_fields("line"))
            .withColumn("problem", rejection_reason)
        )
