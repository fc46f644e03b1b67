"""DuckDB reference queries for the housing analyses, written for readability rather than scale."""

from tablecraft.plans.sql_parts import nan_to_null

_RECODED_FLAG = "coalesce(MAP {'Y': 'Yes', 'N': 'No'}[sold_as_vacant], sold_as_vacant)"
_STRICT_FLAG = f"if({_RECODED_FLAG} = 'Yes', 'Yes', 'No')"
_MATCH_KEY = "upper(replace(property_address, ' ', ''))"
_DERIVED_EXPRS = """
    CAST(sale_date AS DATE) AS sale_date_converted,
    trim(split_part(property_address, ',', 1), ' ') AS address,
    CASE WHEN contains(property_address, ',')
        THEN trim(regexp_replace(property_address, '^[^,]*,', ''), ' ') END AS city,
    trim(string_split(owner_address, ',')[-3], ' ') AS address_owner,
    trim(string_split(owner_address, ',')[-2], ' ') AS city_owner,
    trim(string_split(owner_address, ',')[-1], ' ') AS state_owner
"""

RAW_SALES = "SELECT * FROM housing_sales"

PREVIEW = f"{RAW_SALES} ORDER BY unique_id LIMIT 100"

MISSING_ADDRESSES = f"{RAW_SALES} WHERE property_address IS NULL"

INCOMPLETE_PARCELS = f"{RAW_SALES} SEMI JOIN ({MISSING_ADDRESSES}) USING (parcel_id)"

ADDRESS_FILL_CANDIDATES = f"""
SELECT taker.unique_id, donor.unique_id AS donor_id, parcel_id,
    donor.property_address AS property_address_fixed
FROM ({MISSING_ADDRESSES}) AS taker JOIN housing_sales AS donor USING (parcel_id)
WHERE taker.unique_id <> donor.unique_id
"""

FILLED_SALES = """
SELECT * REPLACE (
    coalesce(
        property_address,
        (SELECT min(property_address) FROM housing_sales WHERE parcel_id = sale.parcel_id)
    ) AS property_address
)
FROM housing_sales AS sale
"""

FILLED_ADDRESSES = f"""
SELECT unique_id, filled.parcel_id, filled.property_address,
    CASE WHEN given.property_address IS NOT NULL THEN 'given'
        WHEN filled.property_address IS NOT NULL THEN 'filled'
        ELSE 'missing' END AS address_status
FROM ({FILLED_SALES}) AS filled JOIN housing_sales AS given USING (unique_id)
"""

DERIVED_COLUMNS = f"SELECT *, {_DERIVED_EXPRS} FROM housing_sales"

SALE_DAYS = f"SELECT unique_id, sale_date, sale_date_converted FROM ({DERIVED_COLUMNS})"

SPLIT_ADDRESSES = f"""
SELECT unique_id, address, city, address_owner, city_owner, state_owner FROM ({DERIVED_COLUMNS})
"""

PROPERTY_ADDRESSES = (
    f"SELECT unique_id, property_address, address, city FROM ({DERIVED_COLUMNS})"
)

OWNER_ADDRESSES = f"""
SELECT unique_id, owner_address, address_owner, city_owner, state_owner
FROM ({DERIVED_COLUMNS}) WHERE owner_address IS NOT NULL
"""

FLAG_VALUE_COUNTS = f"""
SELECT sold_as_vacant, count(*) AS n_rows, {_STRICT_FLAG} AS as_yes_no, {_RECODED_FLAG} AS recoded
FROM housing_sales GROUP BY sold_as_vacant
"""

STRICT_FLAGS = (
    f"SELECT unique_id, sold_as_vacant, {_STRICT_FLAG} AS as_yes_no FROM housing_sales"
)

RECODED_SALES = (
    f"SELECT * REPLACE ({_RECODED_FLAG} AS sold_as_vacant) FROM housing_sales"
)

_DUPLICATE_GROUPS = f"""
SELECT *, min(unique_id) OVER same_sale AS kept_id, count(*) OVER same_sale AS copy_no
FROM ({FILLED_SALES})
WINDOW same_sale AS (
    PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference
    ORDER BY unique_id
)
"""

NUMBERED_DUPLICATES = f"SELECT * EXCLUDE (kept_id) FROM ({_DUPLICATE_GROUPS})"

DUPLICATE_ROWS = f"""
SELECT unique_id, kept_id, copy_no, parcel_id, property_address, sale_price, sale_date,
    legal_reference
FROM ({_DUPLICATE_GROUPS}) WHERE unique_id <> kept_id
"""

REPAIRED_SALES = f"""
SELECT * EXCLUDE (kept_id, copy_no) REPLACE ({_RECODED_FLAG} AS sold_as_vacant)
FROM ({_DUPLICATE_GROUPS}) WHERE unique_id = kept_id
"""

CLEAN_SALES = f"""
SELECT unique_id, parcel_id, sale_price, legal_reference, sold_as_vacant, {_DERIVED_EXPRS}
FROM ({REPAIRED_SALES})
"""

CLEANING_CHECKS = f"""
SELECT * FROM (VALUES
    ('null_address',
        (SELECT count(*) FROM ({MISSING_ADDRESSES})),
        (SELECT count(*) FROM ({FILLED_SALES}) WHERE property_address IS NULL)),
    ('short_flag', (SELECT count(*) FROM housing_sales WHERE sold_as_vacant IN ('Y', 'N')), 0),
    ('surplus_copies', (SELECT count(*) FROM ({DUPLICATE_ROWS})), 0),
    ('rows', (SELECT count(*) FROM housing_sales), (SELECT count(*) FROM ({CLEAN_SALES})))
) AS checks (check_name, n_before, n_after)
"""

# DuckDB computes edit distance in bytes, so first map each character in a pair to a single byte.
NEAR_DUPLICATES = f"""
WITH sales AS (
    SELECT *, CAST(sale_date AS DATE) AS day, {_MATCH_KEY} AS text FROM ({REPAIRED_SALES})
),
candidates AS (
    SELECT a.unique_id, b.unique_id AS other_id, parcel_id, a.text, b.text AS other_text,
        array_to_string(list_distinct(string_split(a.text || b.text, '')), '') AS alphabet,
        (SELECT string_agg(chr(CAST(code AS INTEGER)), '') FROM range(1, 128) AS r (code)) AS bytes
    FROM sales AS a JOIN sales AS b USING (parcel_id, sale_price, legal_reference, day)
    WHERE a.unique_id < b.unique_id
)
SELECT unique_id, other_id, parcel_id,
    CAST(
        levenshtein(translate(text, alphabet, bytes), translate(other_text, alphabet, bytes))
        AS INTEGER
    ) AS distance
FROM candidates WHERE distance <= 2
"""

PROPERTY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT parcel_id, nullif({_MATCH_KEY}, '') AS address
    FROM housing_sales WHERE parcel_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.parcel_id AS reached, b.parcel_id AS neighbour
    FROM uses AS a JOIN uses AS b USING (address)
),
reach (parcel_id, reached) AS (
    SELECT DISTINCT parcel_id, parcel_id FROM uses
    UNION
    SELECT parcel_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT parcel_id, min(reached) AS group_id, count(*) AS n_parcels FROM reach GROUP BY parcel_id
"""

CITY_MARKET = f"""
SELECT city, CAST(year(sale_date_converted) AS INTEGER) AS sale_year, count(*) AS n_sales,
    sum({nan_to_null("sale_price")}) AS total_price,
    median({nan_to_null("sale_price")}) AS median_price,
    count(*) FILTER (sold_as_vacant = 'Yes') / count(*) AS vacant_share
FROM ({CLEAN_SALES}) WHERE city IS NOT NULL AND sale_date_converted IS NOT NULL GROUP BY ALL
"""
