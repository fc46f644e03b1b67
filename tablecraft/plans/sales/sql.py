"""Reference DuckDB SQL for the sales queries, written for clarity rather than scale."""

from tablecraft.plans.sales.cleaning import ORDER_FIELDS, ORDER_HEADERS
from tablecraft.plans.sql_parts import (
    NULL_TOKENS,
    DECIMAL_PATTERN,
    pearson,
    union_all,
    parse_bigint,
)

_N_MISSING = " + ".join(f"CAST({field} IS NULL AS INTEGER)" for field in ORDER_FIELDS)
_IS_HEADER = "coalesce(order_date LIKE 'Or%', false)"
_AMOUNT_AGGREGATES = """
    CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS quantity_ordered,
    coalesce(sum(revenue), 0) AS revenue
"""
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'


def _clean_lines_sql(raw_table: str) -> str:
    return rf"""
    SELECT line_pos, order_id, product, units AS quantity_ordered, price AS price_each,
        moment AS order_date, purchase_address, CAST(month(moment) AS INTEGER) AS month,
        units * price AS revenue,
        nullif(trim(parts[2], ' '), '') || ' ' || nullif(regexp_extract(parts[3], '[^ ]+'), '')
            AS city,
        CAST(hour(moment) AS INTEGER) AS hour, CAST(minute(moment) AS INTEGER) AS minute
    FROM (
        SELECT *, {parse_bigint("quantity_ordered")} AS units,
            CASE WHEN regexp_full_match(price_each, {DECIMAL_PATTERN})
                THEN TRY_CAST(price_each AS DOUBLE) END AS price,
            CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d\d \d\d:\d\d')
                THEN try_strptime(order_date[:6] || '20' || order_date[7:], '%m/%d/%Y %H:%M')
                END AS moment,
            string_split(purchase_address, ',') AS parts
        FROM {raw_table} WHERE {_N_MISSING} < 6 AND NOT {_IS_HEADER}
    )
    """


def _combinations_sql(lines: str, size: int) -> str:
    positions = range(1, size + 1)
    item_columns = ", ".join(f"line_{pos}.product AS item_{pos}" for pos in positions)
    joins = " ".join(
        f"JOIN usable AS line_{pos} USING (order_id)" for pos in positions[1:]
    )
    ordering_condition = " AND ".join(
        f"line_{pos - 1}.line_pos < line_{pos}.line_pos" for pos in positions[1:]
    )
    return f"""
    WITH usable AS (SELECT order_id, line_pos, product FROM {lines} WHERE product IS NOT NULL)
    SELECT {item_columns}, count(*) AS n FROM usable AS line_1 {joins} WHERE {ordering_condition} GROUP BY ALL
    """


def _top_combinations_sql(lines: str, size: int) -> str:
    item_columns = ", ".join(f"item_{pos}" for pos in range(1, size + 1))
    return f"""
    SELECT *, CAST(row_number() OVER (ORDER BY n DESC, {item_columns}) AS INTEGER) AS rank
    FROM ({_combinations_sql(lines, size)}) QUALIFY rank <= 10
    """


_CSV_RECORDS = f"""
WITH parsed AS (
    SELECT line_pos, source_file, is_first, text,
        regexp_full_match(text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') AS well_quoted,
        list_transform(
            regexp_extract_all(',' || text, ',({_CSV_FIELD_PATTERN})', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM (
        SELECT *, line_pos = min(line_pos) OVER (PARTITION BY source_file) AS is_first,
            if(is_first AND line[1] = chr(65279), line[2:], line) AS text
        FROM order_csv_lines
    )
),
headers AS (SELECT source_file, if(well_quoted, fields, NULL) AS names FROM parsed WHERE is_first),
judged AS (
    SELECT *, CASE WHEN names IS NULL THEN 'broken_header'
        WHEN NOT well_quoted THEN 'broken_quoting'
        WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
    FROM parsed JOIN headers USING (source_file) WHERE NOT is_first AND text <> ''
),
records AS (
    SELECT line_pos, source_file, names,
        list_transform(fields, lambda field: if(field IN {NULL_TOKENS}, NULL, field)) AS fields
    FROM judged WHERE reason IS NULL
)
"""

_ALIGNED_FIELDS = ", ".join(
    f"fields[list_position(names, '{header}')] AS {name}"
    for header, name in ORDER_HEADERS.items()
)

MERGED_FILES = (
    f"{_CSV_RECORDS} SELECT line_pos, source_file, {_ALIGNED_FIELDS} FROM records"
)

QUARANTINED_LINES = f"""
{_CSV_RECORDS}
SELECT line_pos, source_file, text AS line, reason FROM judged WHERE reason IS NOT NULL
"""

CSV_COLUMN_TYPES = f"""
{_CSV_RECORDS},
declared AS (
    SELECT source_file, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM headers
),
cells AS (SELECT *, fields[column_no] AS value FROM declared LEFT JOIN records USING (source_file))
SELECT source_file, CAST(column_no AS INTEGER) AS column_no, column_name,
    CASE WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]+ *'))
            AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, {DECIMAL_PATTERN})) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(line_pos) AS n_rows, count(line_pos) - count(value) AS n_missing
FROM cells GROUP BY source_file, column_no, column_name
"""

INCOMPLETE_ROWS = (
    f"SELECT *, {_N_MISSING} AS n_missing FROM order_lines WHERE n_missing > 0"
)

CLEAN_LINES = _clean_lines_sql("order_lines")

_LINES = f"({CLEAN_LINES})"

UNPARSED_VALUES = union_all(
    f"""
    SELECT line_pos, source_file, '{raw_column}' AS column_name, raw.{raw_column} AS raw_value
    FROM order_lines AS raw JOIN {_LINES} AS typed USING (line_pos)
    WHERE raw.{raw_column} IS NOT NULL AND typed.{parsed_column} IS NULL
    """
    for raw_column, parsed_column in [
        ("quantity_ordered", "quantity_ordered"),
        ("price_each", "price_each"),
        ("order_date", "order_date"),
        ("purchase_address", "city"),
    ]
)

LOAD_LEDGER = f"""
WITH received AS (
    SELECT *, {_N_MISSING} = 6 AS is_blank, {_IS_HEADER} AS is_header FROM order_lines
)
SELECT source_file, count(*) AS n_raw, count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (is_header) AS n_header, count(loaded.line_pos) AS n_loaded,
    count(loaded.line_pos) FILTER (
        received.quantity_ordered IS NOT NULL AND loaded.quantity_ordered IS NULL
        OR received.price_each IS NOT NULL AND loaded.price_each IS NULL
        OR received.order_date IS NOT NULL AND loaded.order_date IS NULL
    ) AS n_unparsed,
    coalesce(sum(revenue), 0) AS revenue
FROM received LEFT JOIN {_LINES} AS loaded ON received.line_pos = loaded.line_pos
GROUP BY source_file
"""

BY_MONTH = f"SELECT month, {_AMOUNT_AGGREGATES} FROM {_LINES} WHERE month IS NOT NULL GROUP BY month"

BY_CITY = f"SELECT city, {_AMOUNT_AGGREGATES} FROM {_LINES} WHERE city IS NOT NULL GROUP BY city"

BY_PRODUCT = f"SELECT product, {_AMOUNT_AGGREGATES} FROM {_LINES} WHERE product IS NOT NULL GROUP BY product"

BY_HOUR = f"""
SELECT hour, count(order_id) AS n_lines, count(product) AS n_product,
    count(quantity_ordered) AS n_quantity_ordered, count(price_each) AS n_price_each,
    count(purchase_address) AS n_purchase_address
FROM {_LINES} WHERE hour IS NOT NULL GROUP BY hour
"""

PRODUCT_RANKING = f"""
SELECT *, rank() OVER (ORDER BY quantity_ordered DESC) AS quantity_rank,
    rank() OVER (ORDER BY round(revenue, 2) DESC) AS revenue_rank
FROM ({BY_PRODUCT})
"""

PRICE_VS_QUANTITY = f"""
SELECT product, CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS quantity_ordered,
    avg(price_each) AS mean_price
FROM {_LINES} WHERE product IS NOT NULL GROUP BY product
"""

PRICE_LIST = f"SELECT product, mean_price FROM ({PRICE_VS_QUANTITY})"

ORDER_VALUE_QUANTILES = f"""
SELECT month, count(*) AS n_orders,
    quantile_cont(value, 0.025) AS q025, quantile_cont(value, 0.25) AS q250,
    quantile_cont(value, 0.5) AS q500, quantile_cont(value, 0.75) AS q750,
    quantile_cont(value, 0.975) AS q975
FROM (
    SELECT month, sum(revenue) AS value FROM {_LINES}
    WHERE order_id IS NOT NULL AND month IS NOT NULL AND revenue IS NOT NULL
    GROUP BY month, order_id
)
GROUP BY month
"""

DISTINCT_BUYERS = f"""
SELECT city, month, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT purchase_address) AS n_addresses
FROM {_LINES} WHERE city IS NOT NULL AND month IS NOT NULL GROUP BY city, ROLLUP (month)
"""

PEAK_HOURS = f"""
SELECT city,
    CAST(row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, hour) AS INTEGER) AS rank,
    hour, count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM {_LINES} WHERE order_id IS NOT NULL AND city IS NOT NULL AND hour IS NOT NULL
GROUP BY city, hour QUALIFY rank <= 3
"""

_BASKET_LINES = (
    f"(SELECT * FROM {_LINES} WHERE order_id IS NOT NULL AND product IS NOT NULL)"
)

PRODUCT_LISTS = f"""
SELECT order_id, string_agg(product, ',' ORDER BY line_pos) AS products, count(*) AS n_lines
FROM {_BASKET_LINES} GROUP BY order_id HAVING count(*) > 1
"""

LINES_WITH_PRODUCT_LIST = f"""
SELECT line_pos, order_id, product, products
FROM {_BASKET_LINES} JOIN ({PRODUCT_LISTS}) USING (order_id)
"""

PAIR_COUNTS = _combinations_sql(_LINES, 2)

TOP_PAIRS = _top_combinations_sql(_LINES, 2)

TOP_TRIPLES = _top_combinations_sql(_LINES, 3)

FREQUENT_PAIRS = f"""
SELECT item_1, item_2, n AS n_estimate FROM ({PAIR_COUNTS}) QUALIFY n >= 0.0005 * sum(n) OVER ()
"""

_ORDER_PRODUCTS_CTE = (
    f"members AS (SELECT DISTINCT order_id, product FROM {_BASKET_LINES})"
)

PAIR_AFFINITY = f"""
WITH {_ORDER_PRODUCTS_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS n, count(DISTINCT order_id) OVER () AS n_all
    FROM members
)
SELECT a.product AS item_1, b.product AS item_2, count(*) AS n_orders,
    count(*) / n_all AS support, count(*) / a.n AS confidence_1, count(*) / b.n AS confidence_2,
    count(*) * n_all / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b USING (order_id, n_all) WHERE a.product < b.product
GROUP BY a.product, b.product, a.n, b.n, n_all HAVING count(*) >= 5
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_ORDER_PRODUCTS_CTE},
threshold AS (
    SELECT greatest(ceil(count(*) / 5000), 5)
    FROM (SELECT order_id FROM members GROUP BY order_id HAVING count(*) > 1)
),
contained (order_id, products, n_orders) AS (
    SELECT order_id, [product], CAST(0 AS BIGINT) FROM members
    UNION ALL
    SELECT order_id, products || [product], count(*) OVER (PARTITION BY products, product) AS n
    FROM contained JOIN members USING (order_id) WHERE product > products[-1]
    QUALIFY n >= (SELECT * FROM threshold)
)
SELECT DISTINCT products, CAST(len(products) AS INTEGER) AS n_products, n_orders
FROM contained WHERE len(products) > 1
"""

_LONG_FORMAT_QUERIES = [
    *(f"""
        SELECT '{key}' AS report, CAST({key} AS VARCHAR) AS label_1,
            CAST(NULL AS VARCHAR) AS label_2, CAST(NULL AS VARCHAR) AS label_3,
            count(order_id) AS n, {_AMOUNT_AGGREGATES}
        FROM lines WHERE {key} IS NOT NULL GROUP BY {key}
        """ for key in ("month", "city", "hour", "product")),
    f"SELECT 'pair', item_1, item_2, NULL, n, NULL, NULL FROM ({_top_combinations_sql('lines', 2)})",
    f"SELECT 'triple', item_1, item_2, item_3, n, NULL, NULL FROM ({_top_combinations_sql('lines', 3)})",
]

LONG_FORMAT_REPORTS = f"""
WITH merged AS ({MERGED_FILES}), lines AS ({_clean_lines_sql("merged")})
{union_all(_LONG_FORMAT_QUERIES)}
"""

PRICE_QUANTITY_CORRELATION = f"""
SELECT count(*) AS n_products,
    CASE WHEN max(mean_price) - min(mean_price) > 1e-9 * max(abs(mean_price))
        THEN {pearson("mean_price", "quantity_ordered")} END AS corr
FROM ({PRICE_VS_QUANTITY}) WHERE mean_price IS NOT NULL
"""
