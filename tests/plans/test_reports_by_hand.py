"""Test reports on small synthetic datasets against hand-calculated results."""

import datetime as dt

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from tablecraft.plans.clinics import rates
from tablecraft.plans.epidemic import mortality, pairing, panels, repair, vaccination
from tablecraft.plans.housing import resales
from tablecraft.plans.sales import cleaning, reports
from tablecraft.scratch import checkpoint
from tablecraft.sources.inputs import CLINIC_YEARS, DEATHS, ORDER_LINES, VACCINATIONS
from tests.support import assert_same_rows, named_params, collect_rows

D1, D2, D3, D4 = (dt.date(2021, 1, day) for day in (1, 2, 3, 4))
HOME_LOCATION = "United States"

# Each location exercises a different report filter.
PANEL = [
    ("Full", D2, "Asia", 1000.0, 10.0, 100.0, "1", "5"),
    ("Few cases", D2, "Asia", 1000.0, 20.0, 50.0, "2", "4"),
    ("No cases", D2, "Asia", 1000.0, None, None, "3", "3"),
    ("Unpeopled", D2, "Asia", None, 30.0, 200.0, "4", "2"),
    ("Stopped", D1, "Asia", 1000.0, 40.0, 400.0, "5", "1"),
    (HOME_LOCATION, D1, None, 1000.0, 1.0, 100.0, "1", "20"),
    (HOME_LOCATION, D2, None, None, 1.0, 100.0, "1", "30"),
    ("Asia", D2, None, 5000.0, 7.0, 700.0, "6", "60"),
    ("Low income", D2, None, 5000.0, 8.0, 800.0, "7", "70"),
]

EXPECTED = {
    mortality.global_totals: [(100.0, 15, 15.0)],
    mortality.fatality_ranking: [
        ("Full", 100.0, 5, 5.0, 1),
        ("Unpeopled", 200.0, 2, 1.0, 2),
    ],
    mortality.fatality_of_location: [(HOME_LOCATION, D1, 100.0, 20, 20.0)],
    mortality.fatality_daily: [
        ("Few cases", D2, 20.0, 50.0, 2, 4, 8.0),
        ("Full", D2, 10.0, 100.0, 1, 5, 5.0),
        ("No cases", D2, None, None, 3, 3, None),
        ("Stopped", D1, 40.0, 400.0, 5, 1, 0.25),
    ],
    mortality.population_impact: [
        ("Few cases", 1000.0, 50.0, 4, 5.0, 0.4),
        ("Full", 1000.0, 100.0, 5, 10.0, 0.5),
        ("Unpeopled", None, 200.0, 2, None, None),
    ],
    mortality.infected_ranking: [
        ("Full", 100.0, 1000.0, 10.0, 1),
        ("Few cases", 50.0, 1000.0, 5.0, 2),
        ("No cases", None, 1000.0, None, 3),
    ],
    mortality.mortality_ranking: [
        ("Full", 5, 1000.0, 0.5, 1),
        ("Few cases", 4, 1000.0, 0.4, 2),
        ("No cases", 3, 1000.0, 0.3, 3),
        ("Unpeopled", 2, None, None, 4),
    ],
    mortality.death_count_ranking: [
        ("Full", 5, 1),
        ("Few cases", 4, 2),
        ("No cases", 3, 3),
    ],
    mortality.continent_totals: [("Asia", 7.0, 6)],
    mortality.income_totals: [("Low income", 8.0, 7)],
}


def create_typed_panels(spark, death_rows, dose_rows):
    return (
        panels.cast_panel_types(spark.createDataFrame(death_rows, DEATHS.schema)),
        panels.cast_panel_types(
            spark.createDataFrame(
                [(*row, *[None] * 6) for row in dose_rows], VACCINATIONS.schema
            )
        ),
    )


@pytest.fixture(scope="module")
def both(spark):
    return list(
        map(
            checkpoint,
            create_typed_panels(spark, PANEL, [(*row[:2], "1") for row in PANEL]),
        )
    )


@pytest.mark.parametrize(("report", "expected"), named_params(EXPECTED))
def test_epidemic_reports_apply_expected_filters(both, report, expected):
    assert collect_rows(report(both[0])) == expected


def test_locations_match_by_substring_or_like_pattern(both):
    def match_locations(*args):
        return [
            row.location
            for row in vaccination.matching_coverage(*both, *args).collect()
        ]

    assert (
        match_locations("States") == match_locations("%St_tes", True) == [HOME_LOCATION]
    )
    assert match_locations("%") == []
    assert pairing.joined(*both).count() == 7


def test_running_totals_include_tied_dates_and_skip_nulls(spark):
    death_rows = [("a", day, "Asia", 1.0, *[None] * 4) for day in (D1, D2, D3, D4)]
    death_rows += [("b", D2, "Asia", 1.0, *[None] * 4)] * 2
    dose_rows = [
        ("a", D1, None),
        ("a", D2, "5"),
        ("a", D2, str(2**40)),
        ("a", D3, None),
        ("a", D4, "-1"),
    ]
    dose_rows += [("b", D1, "9"), ("b", D2, "1")]
    result_df = vaccination.running_doses(
        *create_typed_panels(spark, death_rows, dose_rows)
    )
    assert_same_rows(
        result_df.select("location", "date", "total_vaccinations"),
        [
            ("a", D1, None),
            *(("a", day, 5 + 2**40) for day in (D2, D2, D3)),
            ("a", D4, 4 + 2**40),
        ]
        + [("b", D2, 2)] * 2,
    )


def test_repair_merges_duplicates_and_forward_fills_gaps(spark):
    death_rows = [
        ("a", D1, None, 9.0, 0.0, 5.0, "0", None),
        ("a", D1, "Asia", 8.0, 0.0, 7.0, "0", None),
        ("a", D3, None, None, 0.0, 6.0, "0", "2"),
        ("a", None, "Zone", 99.0, 0.0, 99.0, "0", "99"),
        (None, D4, "Zone", 99.0, 0.0, 99.0, "0", "99"),
    ]
    assert_same_rows(
        repair.repaired(create_typed_panels(spark, death_rows, [])[0]),
        [
            ("a", D1, "Asia", 9.0, None, 7.0, None, None, 2),
            ("a", D2, "Asia", 9.0, 0.0, 7.0, None, None, 0),
            ("a", D3, "Asia", 9.0, -1.0, 6.0, None, 2, 1),
            ("a", D4, "Asia", 9.0, 0.0, 6.0, 0, 2, 0),
        ],
    )


def create_order_lines_df(spark, *lines):
    rows = [
        (line_no, "f", "1", *row, *[None] * (5 - len(row)))
        for line_no, row in enumerate(lines)
    ]
    return spark.createDataFrame(rows, ORDER_LINES.schema)


def test_price_quantity_correlation_uses_product_level_aggregates(spark):
    def compute_correlation(*rows):
        return reports.compute_price_quantity_correlation(
            cleaning.clean(create_order_lines_df(spark, *rows))
        )

    lines = [
        ("a", "1", "0.5"),
        ("a", "2", "1.5"),
        ("b", "1", "2"),
        ("c", "2", "3"),
        ("d", "9", "?"),
    ]
    assert_same_rows(compute_correlation(*lines), [(3, -0.5)])
    assert_same_rows(
        compute_correlation(*[("a", "1", "0.1")] * 3, ("b", "1", "0.1")), [(2, None)]
    )


def test_large_quantities_sum_without_overflow(spark):
    lines = [("a", f"{sign}9{'0' * 18}", "0", "01/02/19 10:00") for sign in "++-"]
    cleaned_df = cleaning.clean(create_order_lines_df(spark, *lines).coalesce(1))
    assert collect_rows(reports.sum_amounts_by(cleaned_df, "month")) == [
        (1, 9 * 10**18, 0.0)
    ]


def test_custom_date_format_applies_to_cleaning_and_unparsed_value_detection(spark):
    raw_df = create_order_lines_df(
        spark,
        ("a", " 1", "", "10.3.2019 2:30", "no city"),
        ("b", "two", None, "03/07/19 18:05"),
    )
    always_unparsed = [
        (0, "price_each", ""),
        (0, "purchase_address", "no city"),
        (1, "quantity_ordered", "two"),
    ]
    default_format_df = cleaning.find_unparsed_values(raw_df).drop("source_file")
    assert_same_rows(
        default_format_df, [*always_unparsed, (0, "order_date", "10.3.2019 2:30")]
    )
    custom_format_df = cleaning.find_unparsed_values(raw_df, "d.M.yyyy H:mm").drop(
        "source_file"
    )
    assert_same_rows(
        custom_format_df, [*always_unparsed, (1, "order_date", "03/07/19 18:05")]
    )
    timestamps_df = cleaning.clean(raw_df, "d.M.yyyy H:mm").select("order_date")
    assert collect_rows(timestamps_df) == [(dt.datetime(2019, 3, 10, 2, 30),), (None,)]


def test_compares_yearly_rates_of_two_clinics(spark):
    rows = [
        (1841, 10, 1, "a"),
        (1841, 30, 9, "a"),
        (1841, 8, 1, "b"),
        (1841, None, 7, "b"),
    ]
    rows += [(1840, 0, 0, "a"), (1840, 4, 2, "b"), (1842, 5, 5, "A")]
    years_df = spark.createDataFrame(rows, CLINIC_YEARS.schema)
    assert collect_rows(rates.compare_two_clinics(years_df, "a", "b")) == [
        (1840, None, 0.5, None),
        (1841, 0.25, 0.125, 0.125),
    ]
    assert collect_rows(rates.with_proportion(years_df, clinic="A")) == [
        (1842, 5, 5, "A", 1.0)
    ]


def test_resale_index_minimizes_residuals_and_is_null_for_disconnected_years(spark):
    sales_by_parcel = {
        "a": [(2011, 7), (2011, 100), (2012, 200), (2012, 50), (2013, 100)],
        "b": [(2011, 10), (2012, 0), (2013, 320)],
        "c": [(2015, 1), (2016, 2)],
        "d": [(2009, 5)],
        None: [(2008, 1), (2011, 9)],
    }
    rows = [
        (parcel_id, dt.date(year, 6, 1), float(price))
        for parcel_id, history in sales_by_parcel.items()
        for year, price in history
    ]
    sales_df = spark.createDataFrame(
        rows, "parcel_id string, sale_date_converted date, sale_price double"
    )
    sales_df = sales_df.withColumn("unique_id", monotonically_increasing_id())
    # The price ratios conflict: 2x (2011-2012), 2x (2012-2013) and 32x (2011-2013).
    # Least squares assigns each resale a third of the discrepancy on the log scale.
    expected = [
        (2011, 2, 100.0),
        (2012, 2, 400.0),
        (2013, 2, 1600.0),
        (2015, 1, None),
        (2016, 1, None),
    ]
    assert_same_rows(resales.compute_price_index(sales_df), expected)
    assert resales.compute_price_index(sales_df.limit(0)).collect() == []
