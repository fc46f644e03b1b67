"""Tests for declared schemas and CSV I/O, using synthetic and deliberately malformed data."""

"""Declared tables and CSV files. The broken lines here are made up for the tests."""

import datetime as dt
import itertools

import pytest

from tablecraft.sources.csv_files import infer_types, read_csv, write_csv
from tablecraft.sources.csv_lines import (
    MALFORMED_QUOTING,
    TOO_MANY_FIELDS,
    CsvFiles,
    read_lines,
)
from tablecraft.sources.inputs import BIGINT, CLINIC_MONTHS, CLINIC_YEARS, TEXT
from tablecraft.sources.relations import replace_temp_table
from tablecraft.sources.tables import (
    MissingColumnError,
    conform,
    build_schema,
    snake_case,
)
from tests.support import assert_same_rows, collect_rows, settings


@pytest.mark.parametrize(
    "name", ["UniqueID ", "Unique ID", "unique_id", "uniqueId", "UNIQUE-ID"]
)
def test_column_names_are_normalised(name):
    assert snake_case(name) == "unique_id"


def test_missing_column_fails_fast(spark, tmp_path):
    spark.createDataFrame([(1841, 10)], "year int, births int").write.parquet(
        f"{tmp_path}/years"
    )
    with pytest.raises(MissingColumnError, match="deaths"):
        CLINIC_YEARS.read(spark, f"{tmp_path}/years")


def test_conform_casts_to_schema_and_keeps_extra_columns(spark):
    rows = [("x", "12.0", 25_000_000.0), ("y", "many", 0.5), ("z", None, 0.0)]
    df = spark.createDataFrame(rows, "Note string, Births string, Count double")
    conformed = conform(df, build_schema(count=TEXT, births=BIGINT))
    assert conformed.columns == ["count", "births", "note"]
    assert collect_rows(conformed) == [
        ("25000000", 12, "x"),
        ("0.5", None, "y"),
        ("0", None, "z"),
    ]


def test_reads_single_clinic_csv_and_parses_dates(spark, tmp_path):
    (tmp_path / "months.csv").write_text(
        "date,births,deaths\r\n1841-01-01,200,30\r\nunknown,NA,1\r\n"
    )
    months = CLINIC_MONTHS.read(spark, str(tmp_path / "months.csv"), "csv")
    assert collect_rows(months) == [
        (dt.date(1841, 1, 1), 200, 30, None),
        (None, None, 1, None),
    ]


def test_types_are_inferred_from_all_files_in_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_text("day,No. sold,price,note\n1847-06-01, 1,2,3\n")
    (tmp_path / "b.csv").write_text("day,No. sold,price,note\n,NA,2.5,three\n")
    df = infer_types(read_csv(spark, str(tmp_path), multiline=False), dates=["day"])
    assert [dtype for _, dtype in df.dtypes] == ["date", "bigint", "double", "string"]
    assert_same_rows(
        df, [(dt.date(1847, 6, 1), 1, 2.0, "3"), (None, None, 2.5, "three")]
    )


def test_reads_catalog_table_and_replaces_temp_table(spark):
    for year in ("1841", "1842.0", "1843"):
        df = spark.createDataFrame(
            [(year, 5, 1, "clinic 1")], "a string, b int, c int, d string"
        )
        replace_temp_table("years", CLINIC_YEARS.schema, df)
    assert collect_rows(CLINIC_YEARS.read(spark, "years", "table")) == [
        (1843, 5, 1, "clinic 1")
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    characters = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "\ufeff",
        "\u2028",
        "\x00",
        "🎬",
        "a",
    ]
    texts = [
        "".join(seq)
        for length in (1, 2, 3)
        for seq in itertools.product(characters, repeat=length)
    ]
    rows = [
        *zip(texts, reversed(texts), strict=True),
        (None, None),
        ("x" * 100_000, None),
    ]
    write_csv(
        spark.createDataFrame(rows, "first string, second string"), f"{tmp_path}/texts"
    )
    assert_same_rows(read_csv(spark, f"{tmp_path}/texts"), rows)


def test_lines_are_numbered_in_file_order_when_files_are_split(spark, tmp_path):
    files = {"a 100%+.csv": 900, "b.csv": 1, "more/b.csv": 30, "zé.csv": 400}
    (tmp_path / "more").mkdir()
    lines = [
        (name, f"line {number}")
        for name, length in files.items()
        for number in range(length)
    ]
    for name in files:
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for file, line in lines if file == name)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered = read_lines(spark, str(tmp_path))
    assert_same_rows(
        numbered, [(number, *line) for number, line in enumerate(lines, start=1)]
    )


def test_columns_align_by_name_and_malformed_lines_are_quarantined(spark):
    lines = ["\ufeffB,A,B", "1,2,3", "", "only", '"open,x', "1,2,3,4", "B,A,B"]
    rows = [(number, "f", line) for number, line in enumerate(lines)] + [
        (7, "g", "A"),
        (8, "g", "NA"),
    ]
    files = CsvFiles.from_lines(
        spark.createDataFrame(rows, "line_pos bigint, source_file string, line string")
    )
    assert_same_rows(
        files.align({"A": "a", "B": "b"}).select("line_pos", "a", "b"),
        [(1, "2", "1"), (3, None, "only"), (6, "A", "B"), (8, None, None)],
    )
    assert_same_rows(
        files.set_aside(),
        [(4, "f", '"open,x', MALFORMED_QUOTING), (5, "f", "1,2,3,4", TOO_MANY_FIELDS)],
    )


def test_stray_header_quote_is_literal_and_malformed_header_quarantines_rows(spark):
    lines = [
        ("f", 'A,Size ("),B'),
        ("f", '1,27",2'),
        ("g", 'A,"B'),
        ("g", "3"),
        ("g", ""),
    ]
    rows = [(number, *line) for number, line in enumerate(lines)]
    files = CsvFiles.from_lines(
        spark.createDataFrame(rows, "line_pos bigint, source_file string, line string")
    )
    assert collect_rows(files.align({"A": "a", "B": "b"})) == [(1, "f", "1", "2")]
    assert collect_rows(files.set_aside()) == [(3, "g", "3", "broken_header")]


@pytest.mark.parametrize("multiline", [False, True])
def test_missing_fields_are_null_and_extra_fields_raise(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text('date,births,deaths\n1841-01-01,"1,2,3"\n')
    actual = read_csv(spark, str(tmp_path), multiline=multiline)
    assert collect_rows(actual) == [("1841-01-01", "1,2,3", None)]
    (tmp_path / "b.csv").write_text("date,births,deaths\n1841-01-01,1,254,37\n")
    with pytest.raises(Exception, match="too many fields in 1841-01-01,1,254,37"):
        read_csv(spark, str(tmp_path), multiline=multiline).select("births").collect()


@pytest.mark.parametrize("read", [read_csv, read_lines])
def test_rejects_data_file_that_spark_would_skip(spark, tmp_path, read):
    (tmp_path / "more").mkdir()
    for name in ("a.csv", "_SUCCESS", "more/_b.csv"):
        (tmp_path / name).write_text("A\n1\n")
    with pytest.raises(ValueError, match=r"rename \['[^']*more/_b.csv'\]"):
        read(spark, str(tmp_path))


def test_csv_dates_are_parsed_with_custom_format(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "date,births,deaths,clinic\n1/2/1841,5,1,c\n30/2/1841,5,1,c\n"
    )
    months = CLINIC_MONTHS.read(spark, str(tmp_path), "csv", date_format="d/M/yyyy")
    inferred = infer_types(read_csv(spark, str(tmp_path)), ["date"], "d/M/yyyy")
    for df in (months, inferred):
        assert collect_rows(df.select("date")) == [(dt.date(1841, 2, 1),), (None,)]
