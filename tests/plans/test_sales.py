import numpy as np
import pytest
from pyspark.sql.functions import col

from tablecraft.plans.sales import (
    advertising,
    cleaning,
    job,
    offers,
    queries,
    reports,
    sql,
    together,
)
from tablecraft.sources.inputs import ORDER_LINES
from tablecraft.sources.outputs import OutputFolder
from tests.support import (
    assert_matches_sql,
    assert_ordered,
    assert_same_rows,
    named_params,
    collect_rows,
    run_sql,
    stopping_before_commit,
)

REFERENCE_SQL = {
    queries.report_run: sql.LONG_FORMAT_REPORTS,
    queries.merged_files: sql.MERGED_FILES,
    queries.quarantined_lines: sql.QUARANTINED_LINES,
    queries.unparsed_values: sql.UNPARSED_VALUES,
    queries.price_quantity_correlation: sql.PRICE_QUANTITY_CORRELATION,
    queries.csv_column_types: sql.CSV_COLUMN_TYPES,
    queries.incomplete_rows: sql.INCOMPLETE_ROWS,
    queries.clean_lines: sql.CLEAN_LINES,
    queries.load_ledger: sql.LOAD_LEDGER,
    queries.by_month: sql.BY_MONTH,
    queries.by_city: sql.BY_CITY,
    queries.by_hour: sql.BY_HOUR,
    queries.product_ranking: sql.PRODUCT_RANKING,
    queries.best_sellers: sql.BY_PRODUCT,
    queries.best_earners: sql.BY_PRODUCT,
    queries.price_vs_quantity: sql.PRICE_VS_QUANTITY,
    queries.price_list: sql.PRICE_LIST,
    queries.order_value_quantiles: sql.ORDER_VALUE_QUANTILES,
    queries.peak_hours: sql.PEAK_HOURS,
    queries.product_lists: sql.PRODUCT_LISTS,
    queries.lines_with_product_list: sql.LINES_WITH_PRODUCT_LIST,
    queries.pair_counts: sql.PAIR_COUNTS,
    queries.top_pairs: sql.TOP_PAIRS,
    queries.top_triples: sql.TOP_TRIPLES,
    queries.frequent_pairs: sql.FREQUENT_PAIRS,
    queries.pair_affinity: sql.PAIR_AFFINITY,
    queries.frequent_product_sets: sql.FREQUENT_PRODUCT_SETS,
}

SORT_ORDERS = {
    queries.by_month: ["month"],
    queries.by_city: ["city"],
    queries.by_hour: ["hour"],
    queries.product_ranking: ["quantity_rank"],
    queries.best_sellers: ["quantity_ordered DESC"],
    queries.best_earners: ["revenue DESC"],
    queries.price_vs_quantity: ["product"],
}


@pytest.mark.parametrize(("query", "statement"), named_params(REFERENCE_SQL))
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize(("query", "order"), named_params(SORT_ORDERS))
def test_reports_are_ordered(spark, awkward_dir, query, order):
    assert_ordered(query(spark, awkward_dir), order)


@pytest.fixture
def shop_files(tmp_path) -> str:
    """Write two monthly CSV files with different headers, a repeated header and a truncated line."""
    folder = tmp_path / "shops"
    folder.mkdir()
    header = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address"
    january = [
        f"\ufeff{header}",
        '1,Phone,1,600,01/31/19 23:59,"7 Oak Rd, Avon, OH 44011"',
        ",,,,,",
        header,
        '2,"Lam',
    ]
    february = [
        "Product,Order ID,Price Each,Quantity Ordered",
        '"Cable, long",1,2.5,2.0',
    ]
    (folder / "2019-01.csv").write_text("\r\n".join(january), encoding="utf-8")
    (folder / "2019-02.csv").write_text("\n".join(february), encoding="utf-8")
    return str(folder)


def test_report_job_builds_reports_from_csv_and_is_idempotent(
    spark, shop_files, tmp_path
):
    output = OutputFolder(spark, f"{tmp_path}/reports")
    job.run_reports(spark, shop_files, output.path)
    assert_same_rows(
        job.run_reports(spark, shop_files, output.path),
        [
            ("month", "1", None, None, 1, 1, 600.0),
            ("city", "Avon OH", None, None, 1, 1, 600.0),
            ("hour", "23", None, None, 1, 1, 600.0),
            ("product", "Phone", None, None, 1, 1, 600.0),
            ("product", "Cable, long", None, None, 1, 2, 5.0),
            ("pair", "Phone", "Cable, long", None, 1, None, None),
        ],
    )
    assert collect_rows(output.read("quarantine")) == [
        (5, "2019-01.csv", '2,"Lam', "broken_quoting")
    ]
    assert collect_rows(output.read("baskets")) == [("1", "Phone,Cable, long", 2)]
    assert [
        output.read(name).count() for name in ("lines", "incomplete_rows", "price_list")
    ] == [2, 2, 2]


def test_every_line_is_merged_quarantined_or_skipped(spark, awkward_dir):
    skipped = run_sql(
        "SELECT line_pos FROM order_csv_lines "
        "QUALIFY line = '' OR line_pos = min(line_pos) OVER (PARTITION BY source_file)",
        awkward_dir,
    )
    merged, quarantined = (
        collect_rows(query(spark, awkward_dir).select("line_pos"))
        for query in (queries.merged_files, queries.quarantined_lines)
    )
    assert merged and quarantined
    all_lines = run_sql("SELECT line_pos FROM order_csv_lines", awkward_dir)
    assert_same_rows(merged + quarantined + skipped, all_lines)


def test_rejects_output_path_inside_source(spark, shop_files):
    with pytest.raises(ValueError, match="inside the source"):
        job.merge_files(spark, shop_files, f"{shop_files}/merged")


def test_files_load_exactly_once_despite_redelivery_and_crashes(
    spark, awkward_dir, tmp_path
):
    raw = ORDER_LINES.load(spark, awkward_dir)
    store = OutputFolder(spark, f"{tmp_path}/store")
    job.ingest_batch(raw.where("source_file = 'shop 2.csv'"), store)
    with stopping_before_commit("store"):
        job.ingest_batch(raw, store)
    assert store.read("ledger").count() == 1

    for _ in range(2):
        ledger = job.append_files(spark, ORDER_LINES.path_in(awkward_dir), store.path)
    assert_matches_sql(ledger, sql.LOAD_LEDGER, awkward_dir)
    assert_matches_sql(
        store.read("lines").drop("source_file", "unparsed"),
        sql.CLEAN_LINES,
        awkward_dir,
    )


def test_pairs_preserve_line_order_and_count_duplicates(spark):
    rows = [
        ("1", 1, "A"),
        ("1", 2, "A"),
        ("1", 9, "B"),
        ("2", 3, "B"),
        ("2", 4, "A"),
        (None, 5, "A"),
        (None, 6, "A"),
    ]
    baskets = together.build_order_baskets(
        spark.createDataFrame(rows, "order_id string, line_pos int, product string")
    )
    assert collect_rows(baskets.top_combinations(2, 10)) == [
        ("A", "B", 2, 1),
        ("A", "A", 1, 2),
        ("B", "A", 1, 3),
    ]


def test_estimated_buyers_are_close_to_exact_counts(spark, data_dir):
    exact = {row[:2]: row[2:] for row in run_sql(sql.DISTINCT_BUYERS, data_dir)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(queries.estimated_buyers(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (n_lines, *distinct_counts) in exact.items():
        assert estimated[key][0] == n_lines
        assert list(estimated[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=1
        )


def test_high_cardinality_estimates_ignore_row_order_and_duplicates(spark):
    lines = spark.range(60_000, numPartitions=1).selectExpr(
        "'Avon OH' AS city",
        "1 AS month",
        "string(id) AS order_id",
        "'' AS purchase_address",
    )
    baseline = reports.estimate_distinct_buyers(lines).drop("n_lines")
    duplicated = lines.union(lines).repartition(3).sortWithinPartitions("order_id")
    assert_same_rows(
        reports.estimate_distinct_buyers(duplicated).drop("n_lines"), baseline
    )
    assert baseline.first()[2:] == pytest.approx((60_000, 1), rel=0.04)


def test_city_clusters_use_nearest_centroid_and_are_numbered_by_first_city(
    spark, sample_dir
):
    lines = cleaning.parse_lines(ORDER_LINES.load(spark, sample_dir))
    hourly = lines.groupBy("city", "hour").count().dropna().toPandas()
    counts = (
        hourly.pivot(index="city", columns="hour", values="count")
        .fillna(0)
        .sort_index()
    )
    counts = counts[counts.sum(axis=1) >= advertising.MIN_LINES_FOR_PROFILE]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    actual = (
        queries.city_clusters(spark, sample_dir)
        .toPandas()
        .set_index("city")
        .sort_index()
    )
    centroids = profiles.groupby(actual["cluster"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert actual["n_lines"].to_dict() == counts.sum(axis=1).to_dict()
    assert actual["cluster"].unique().tolist() == [0, 1, 2]
    assert actual["cluster"].tolist() == distances.argmin(axis=1).tolist()
    assert actual["distance"].tolist() == pytest.approx(distances.min(axis=1))


def test_recommendations_beat_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    recs = job.run_recommendations(
        spark, ORDER_LINES.path_in(sample_dir), str(tmp_path)
    )
    hits = dict(OutputFolder(spark, str(tmp_path)).read("hits").collect())

    lines = cleaning.parse_lines(ORDER_LINES.load(spark, sample_dir)).dropna(
        subset=["purchase_address", "product"]
    )
    is_holdout = col("order_date").cast("date") >= offers.TRAINING_CUTOFF
    assert (
        recs.join(
            lines.where(is_holdout), ["purchase_address", "product"], "left_semi"
        ).count()
        == hits["model"]
    )
    assert hits["model"] >= 1.25 * hits["baseline"]
    assert (
        recs.count()
        == 10 * lines.where(~is_holdout).select("purchase_address").distinct().count()
    )
    assert_same_rows(offers.recommend(lines.where(~is_holdout)).offers, recs)
