"""DuckDB reference queries for the film analyses, written for readability rather than scale."""

from tablecraft.plans.sql_parts import NULL_TOKENS, pearson, union_all, nan_to_null
from tablecraft.sources.inputs import FILMS

_RAW_TYPES = {field.name: field.dataType.simpleString() for field in FILMS.schema}
_RELEASE_PARTS = ["released_year", "released_month", "released_day"]
_COLUMNS = [name for name in _RAW_TYPES if name != "year"] + _RELEASE_PARTS
_NUMERIC_COLUMNS = [name for name, dtype in _RAW_TYPES.items() if dtype == "double"]
_STRING_COLUMNS = [name for name in _COLUMNS if name not in _NUMERIC_COLUMNS]


def _normalize_nan_sql(name: str) -> str:
    return nan_to_null(name) if name in _NUMERIC_COLUMNS else name


def _correlations_sql(query: str, columns: list[str]) -> str:
    values = ", ".join(f"CAST({name} AS DOUBLE)" for name in columns)
    return f"""
    WITH cells AS MATERIALIZED (
        SELECT film, unnest({columns}) AS feature, unnest([{values}]) AS value
        FROM (SELECT *, row_number() OVER () AS film FROM ({query}))
    ),
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
            if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
        FROM cells AS a JOIN cells AS b USING (film)
        UNION ALL
        SELECT *, NULL, NULL FROM unnest({columns}) AS a, unnest({columns}) AS b
    )
    SELECT feature_a, feature_b, count(x) AS n, {pearson("x", "y")} AS corr
    FROM pairs GROUP BY feature_a, feature_b
    """


_NULL_NORMALIZED_COLUMNS = ", ".join(
    (
        f"if({name} IN {NULL_TOKENS}, NULL, {name}) AS {name}"
        if dtype == "string"
        else f"{_normalize_nan_sql(name)} AS {name}"
    )
    for name, dtype in _RAW_TYPES.items()
)

EXPORTED_FILMS = f"SELECT {_NULL_NORMALIZED_COLUMNS} FROM films"

NULL_PROFILE = union_all(f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{dtype}' AS data_type,
        count(*) AS n_rows, count(*) - count({_normalize_nan_sql(name)}) AS n_missing,
        n_missing / nullif(n_rows, 0) AS fraction_missing
    FROM films
    """ for position, (name, dtype) in enumerate(_RAW_TYPES.items(), start=1))

CLEAN_FILMS = """
SELECT DISTINCT * EXCLUDE (year) REPLACE (
        if(isfinite(score), score, NULL) AS score,
        TRY_CAST(trunc(votes) AS BIGINT) AS votes,
        TRY_CAST(trunc(budget) AS BIGINT) AS budget,
        TRY_CAST(trunc(gross) AS BIGINT) AS gross,
        if(isfinite(runtime), runtime, NULL) AS runtime
    ),
    string_split(released, ' ')[3] AS released_year,
    string_split(released, ' ')[1] AS released_month,
    string_split(released, ' ')[2] AS released_day
FROM films
"""

YEAR_AUDIT = """
SELECT CAST(written AS BIGINT) - year AS year_gap, count(*) AS n_rows,
    count(written) FILTER (written IS DISTINCT FROM string_split(released, ' ')[3]) AS n_misread
FROM (
    SELECT *,
        list_filter(regexp_extract_all(released, '[0-9]+'), lambda run: len(run) = 4)[1] AS written
    FROM films
)
GROUP BY year_gap
"""

TOP_GROSSING = f"""
SELECT *, CAST(row_number() OVER by_gross AS INTEGER) AS rank FROM ({CLEAN_FILMS})
WINDOW by_gross AS (ORDER BY gross DESC NULLS LAST, {" NULLS LAST, ".join(_COLUMNS)} NULLS LAST)
QUALIFY rank <= 25
"""

TOTALS_BY_COMPANY = f"""
SELECT company, count(*) AS n_films, coalesce(sum(score), 0) AS score,
    CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes,
    CAST(coalesce(sum(budget), 0) AS BIGINT) AS budget,
    CAST(coalesce(sum(gross), 0) AS BIGINT) AS gross,
    coalesce(sum(runtime), 0) AS runtime
FROM ({CLEAN_FILMS}) WHERE company IS NOT NULL GROUP BY company
"""

BUDGET_POINTS = f"""
SELECT name, budget, gross FROM ({CLEAN_FILMS}) WHERE budget IS NOT NULL AND gross IS NOT NULL
"""

BUDGET_REGRESSION = f"""
SELECT count(*) AS n,
    CASE WHEN count(DISTINCT budget) > 1 THEN regr_slope(gross, budget) END AS slope,
    CASE WHEN count(DISTINCT budget) > 1 THEN regr_intercept(gross, budget) END AS intercept
FROM ({BUDGET_POINTS})
"""

BUDGET_VS_GROSS = f"""
SELECT name, CAST(budget AS DOUBLE) AS budget, CAST(gross AS DOUBLE) AS gross,
    intercept + slope * budget AS fitted_gross, slope, intercept
FROM ({BUDGET_POINTS}), ({BUDGET_REGRESSION})
"""


def _bin_sql(axis: str) -> str:
    min_expr = f"CAST(min({axis}) OVER () AS HUGEINT)"
    bin_expr = (
        f"50 * ({axis} - {min_expr}) // greatest(max({axis}) OVER () - {min_expr}, 1)"
    )
    return f"CAST(least({bin_expr}, 49) AS INTEGER) AS {axis}_bin"


SCATTER_DENSITY = f"""
SELECT *, count(*) AS n_films
FROM (SELECT {_bin_sql("budget")}, {_bin_sql("gross")} FROM ({BUDGET_POINTS})) GROUP BY ALL
"""

NUMERIC_CORRELATION = _correlations_sql(CLEAN_FILMS, _NUMERIC_COLUMNS)

_MATRIX_COLUMNS = ", ".join(
    f"max(corr) FILTER (feature_b = '{name}') AS {name}" for name in _NUMERIC_COLUMNS
)

CORRELATION_MATRIX = f"""
SELECT feature_a AS feature, {_MATRIX_COLUMNS} FROM ({NUMERIC_CORRELATION}) GROUP BY feature_a
"""

_CATEGORY_CODE_EXPRS = ", ".join(f"""
    CAST(if({name} IS NULL, 0, dense_rank() OVER (ORDER BY {name} NULLS LAST)) - 1 AS INTEGER)
    AS {name}
    """ for name in _STRING_COLUMNS)

CATEGORY_CODES = f"SELECT * REPLACE ({_CATEGORY_CODE_EXPRS}) FROM ({CLEAN_FILMS})"

ENCODED_CORRELATION = _correlations_sql(CATEGORY_CODES, _COLUMNS)

STRONG_PAIRS = (
    f"SELECT * EXCLUDE (n) FROM ({ENCODED_CORRELATION}) WHERE round(corr, 13) > 0.5"
)

_FACTOR_FITS = [
    *(f"""
        SELECT '{name}' AS feature, count(*) AS n, 2 AS k,
            pow({pearson(name, "gross")}, 2) AS explained
        FROM grossing WHERE {name} IS NOT NULL
        """ for name in ("score", "votes", "budget", "runtime")),
    *(
        f"""
        SELECT '{name}', count(*), count(DISTINCT {name}),
            CASE WHEN count(DISTINCT gross) > 1 THEN var_pop(group_mean) / var_pop(gross) END
        FROM (SELECT *, avg(gross) OVER (PARTITION BY {name}) AS group_mean FROM grossing)
        WHERE {name} IS NOT NULL
        """
        for name in (
            "rating",
            "genre",
            "director",
            "writer",
            "star",
            "country",
            "company",
        )
    ),
]

GROSS_FACTORS = f"""
WITH grossing AS (SELECT * FROM ({CLEAN_FILMS}) WHERE gross IS NOT NULL)
SELECT *, CASE WHEN n > k THEN 1 - (1 - explained) * (n - 1) / (n - k) END AS adjusted
FROM ({union_all(_FACTOR_FITS)})
"""
