import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from tablecraft.operators.ordering import SUMMARY_QUANTILES
from tablecraft.plans.housing import audit, cleaning, job, queries, sql
from tablecraft.sources.inputs import HOUSING_SALES
from tablecraft.sources.outputs import OutputFolder
from tests.support import assert_matches_sql, assert_same_rows, named_params, run_sql

REFERENCE_SQL = {
    queries.raw_sales: sql.RAW_SALES,
    queries.clean_sales: sql.CLEAN_SALES,
    queries.preview: sql.PREVIEW,
    queries.sale_days: sql.SALE_DAYS,
    queries.without_address: sql.MISSING_ADDRESSES,
    queries.incomplete_parcels: sql.INCOMPLETE_PARCELS,
    queries.address_donors: sql.ADDRESS_FILL_CANDIDATES,
    queries.filled_addresses: sql.FILLED_ADDRESSES,
    queries.derived_columns: sql.DERIVED_COLUMNS,
    queries.split_addresses: sql.SPLIT_ADDRESSES,
    queries.property_addresses: sql.PROPERTY_ADDRESSES,
    queries.owner_addresses: sql.OWNER_ADDRESSES,
    queries.flag_spellings: sql.FLAG_VALUE_COUNTS,
    queries.strict_flags: sql.STRICT_FLAGS,
    queries.recoded_sales: sql.RECODED_SALES,
    queries.numbered_copies: sql.NUMBERED_DUPLICATES,
    queries.duplicate_rows: sql.DUPLICATE_ROWS,
    queries.repaired_sales: sql.REPAIRED_SALES,
    queries.cleaning_checks: sql.CLEANING_CHECKS,
    queries.near_duplicates: sql.NEAR_DUPLICATES,
    queries.property_groups: sql.PROPERTY_GROUPS,
    queries.city_market: sql.CITY_MARKET,
}

MIDNIGHT = dt.datetime(2015, 3, 8)


@pytest.fixture
def sales(spark):
    """Return a synthetic sale, its duplicate with a null address, and a later same-day sale."""
    rows = [
        (2, "P1", "7 OAK RD., AVON ", MIDNIGHT, 9.0, "D1", "N", None),
        (1, "P1", None, MIDNIGHT, 9.0, "D1", "Y", "C/O X, 1 FIR LN., ZED, OH"),
        (3, "P1", None, MIDNIGHT.replace(hour=2), 9.0, "D1", "y", "OH"),
    ]
    return spark.createDataFrame(rows, HOUSING_SALES.schema)


@pytest.mark.parametrize(("query", "statement"), named_params(REFERENCE_SQL))
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_deduplicates_on_full_timestamp_after_filling_addresses(sales):
    common_values = MIDNIGHT.date(), "7 OAK RD.", "AVON"
    assert_same_rows(
        cleaning.clean(sales),
        [
            (1, "P1", 9.0, "D1", "Yes", *common_values, "1 FIR LN.", "ZED", "OH"),
            (3, "P1", 9.0, "D1", "y", *common_values, None, None, "OH"),
        ],
    )


def test_quality_checks_detect_all_defect_types(sales):
    duplicated_df = sales.unionByName(sales.filter("unique_id = 2"))
    assert audit.count_remaining_defects(duplicated_df) == {
        "fillable_address": 2,
        "short_flag": 3,
        "surplus_copies": 1,
    }
    assert audit.count_remaining_defects(cleaning.repair(duplicated_df)) == {}


def test_table_is_not_published_when_quality_checks_fail(
    spark, awkward_dir, tmp_path, monkeypatch
):
    paths = HOUSING_SALES.path_in(awkward_dir), str(tmp_path)
    published_df = job.run_cleaning(spark, *paths)
    monkeypatch.setattr(cleaning, "remove_copies", lambda df: df)
    with pytest.raises(job.CleaningError, match="surplus_copies"):
        job.run_cleaning(spark, *paths)
    assert_same_rows(OutputFolder(spark, str(tmp_path)).read("sales"), published_df)


def test_approximate_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    prices_by_year = defaultdict(list)
    price_sql = "SELECT year(sale_date), sale_price FROM housing_sales WHERE NOT isnan(sale_price)"
    for year, price in run_sql(f"{price_sql} AND sale_date IS NOT NULL", data_dir):
        prices_by_year[year].append(price)

    estimates = queries.estimated_price_quantiles(spark, data_dir).collect()
    assert {row["sale_year"]: row["n"] for row in estimates} == {
        year: len(prices) for year, prices in prices_by_year.items()
    }
    for row in estimates:
        prices = np.array(prices_by_year[row["sale_year"]])
        for name, probability in SUMMARY_QUANTILES.items():
            assert (prices < row[name]).sum() <= (probability + 0.005) * len(prices) + 1
            assert (prices <= row[name]).sum() >= (probability - 0.005) * len(
                prices
            ) - 1


def test_preview_is_ordered_by_unique_id(spark, awkward_dir):
    ids = [row.unique_id for row in queries.preview(spark, awkward_dir).collect()]
    assert len(ids) > 1 and ids == sorted(ids)


def test_resale_index_matches_repeat_sales_least_squares_fit(spark, sample_dir):
    resales = run_sql(
        f"""
        SELECT year(lag(sale_date_converted) OVER sales) AS earlier,
            year(sale_date_converted) AS later, ln(sale_price / lag(sale_price) OVER sales)
        FROM ({sql.CLEAN_SALES})
        WHERE parcel_id IS NOT NULL AND sale_date_converted IS NOT NULL
            AND isfinite(sale_price) AND sale_price > 0
        WINDOW sales AS (PARTITION BY parcel_id ORDER BY sale_date_converted, unique_id)
        QUALIFY earlier < later
        """,
        sample_dir,
    )
    prev_year, resale_year, log_returns = map(np.array, zip(*resales, strict=True))
    years = np.union1d(prev_year, resale_year)
    design = (resale_year[:, None] == years).astype(int) - (prev_year[:, None] == years)
    index = 100 * np.exp([0, *np.linalg.lstsq(design[:, 1:], log_returns)[0]])
    expected = zip(
        years.tolist(), abs(design).sum(axis=0).tolist(), index.tolist(), strict=True
    )
    assert_same_rows(queries.resale_index(spark, sample_dir), expected)
