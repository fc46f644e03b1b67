"""Reference DuckDB SQL for the epidemic queries, written for clarity rather than scale."""

from tablecraft.plans.sql_parts import pearson, union_all, parse_bigint, nan_to_null

_TYPED_REPORT_COLUMNS = f"""
    location, date, continent,
    {nan_to_null("population")} AS population,
    {nan_to_null("new_cases")} AS new_cases,
    {nan_to_null("total_cases")} AS total_cases,
    {parse_bigint("new_deaths")} AS new_deaths,
    {parse_bigint("total_deaths")} AS total_deaths
"""
_IS_COUNTRY = "continent IS NOT NULL"
_HAS_POPULATION = "population IS NOT NULL"
_IS_LATEST_DATE = "date = (SELECT max(date) FROM epi_deaths)"


def _percentage_sql(numerator: str, denominator: str) -> str:
    return f"100 * CAST({numerator} AS DOUBLE) / nullif({denominator}, 0)"


def _rank_sql(query: str, measure: str) -> str:
    return f"SELECT *, rank() OVER (ORDER BY {measure} DESC NULLS LAST) AS rank FROM ({query})"


_FATALITY_RATE = _percentage_sql("total_deaths", "total_cases")
_INFECTION_RATE = _percentage_sql("total_cases", "population")
_MORTALITY_RATE = f"{_percentage_sql('total_deaths', 'population')} AS population_dead_from_covid_percentage"

PANEL = f"SELECT {_TYPED_REPORT_COLUMNS} FROM epi_deaths"

VACCINATIONS = f"""
SELECT location, date,
    {parse_bigint("new_vaccinations")} AS new_vaccinations,
    {parse_bigint("people_vaccinated")} AS people_vaccinated,
    {parse_bigint("people_fully_vaccinated")} AS people_fully_vaccinated,
    {parse_bigint("total_boosters")} AS total_boosters,
    {nan_to_null("median_age")} AS median_age,
    {nan_to_null("aged_65_older")} AS aged_65_older,
    {nan_to_null("aged_70_older")} AS aged_70_older
FROM epi_vaccinations
"""

REVISIONS = f"SELECT {_TYPED_REPORT_COLUMNS}, revision_id FROM epi_revisions"

REVISED_PANEL = f"""
SELECT *, CAST(NULL AS BIGINT) AS revision_id
FROM ({PANEL}) ANTI JOIN epi_revisions USING (location, date)
UNION ALL
SELECT * FROM ({REVISIONS})
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY revision_id DESC) = 1
"""

LATEST_DAY = f"SELECT * FROM ({PANEL}) WHERE {_IS_LATEST_DATE}"

GLOBAL_TOTALS = f"""
SELECT *, {_FATALITY_RATE} AS death_rate_percentage
FROM (
    SELECT sum(new_cases) AS total_cases, CAST(sum(new_deaths) AS BIGINT) AS total_deaths
    FROM ({PANEL}) WHERE {_IS_COUNTRY}
)
"""

WORLD_DAILY = f"""
SELECT date,
    sum(new_cases) AS world_new_cases,
    CAST(sum(new_deaths) AS BIGINT) AS world_new_deaths,
    {_percentage_sql("sum(new_deaths)", "sum(new_cases)")} AS daily_death_percentage,
    sum(total_cases) AS world_total_cases,
    CAST(sum(total_deaths) AS BIGINT) AS world_total_deaths,
    {_percentage_sql("sum(total_deaths)", "sum(total_cases)")} AS total_death_percentage
FROM ({PANEL}) WHERE {_IS_COUNTRY} GROUP BY date
"""

COUNTRY_DAILY = f"""
SELECT location, date, new_cases, total_cases, new_deaths, total_deaths
FROM ({PANEL}) WHERE {_IS_COUNTRY} AND {_HAS_POPULATION}
"""

FATALITY_DAILY = (
    f"SELECT *, {_FATALITY_RATE} AS death_percentage FROM ({COUNTRY_DAILY})"
)

LOCATION_FATALITY = f"""
SELECT location, date, total_cases, total_deaths, {_FATALITY_RATE} AS death_percentage
FROM ({PANEL}) WHERE location = 'United States' AND {_HAS_POPULATION}
"""

FATALITY_RANKING = _rank_sql(
    f"""
    SELECT location, total_cases, total_deaths, {_FATALITY_RATE} AS death_rate_percentage
    FROM ({LATEST_DAY}) WHERE {_IS_COUNTRY} AND total_cases >= 100
    """,
    "death_rate_percentage",
)

POPULATION_IMPACT = f"""
SELECT location, population, total_cases, total_deaths,
    {_INFECTION_RATE} AS population_infected_percentage, {_MORTALITY_RATE}
FROM ({LATEST_DAY}) WHERE {_IS_COUNTRY} AND total_cases IS NOT NULL
"""

INFECTED_DAILY = f"""
SELECT location, date, population, total_cases, {_INFECTION_RATE} AS percent_of_population_infected
FROM ({PANEL}) WHERE {_IS_COUNTRY} AND {_HAS_POPULATION}
"""

INFECTED_RANKING = _rank_sql(
    f"""
    SELECT location, total_cases, population, {_INFECTION_RATE} AS population_infected_percentage
    FROM ({LATEST_DAY}) WHERE {_IS_COUNTRY} AND {_HAS_POPULATION}
    """,
    "population_infected_percentage",
)

MORTALITY_RANKING = _rank_sql(
    f"SELECT location, total_deaths, population, {_MORTALITY_RATE} FROM ({LATEST_DAY}) WHERE {_IS_COUNTRY}",
    "population_dead_from_covid_percentage",
)

DEATH_COUNT_RANKING = _rank_sql(
    f"""
    SELECT location, total_deaths AS covid_deaths
    FROM ({LATEST_DAY}) WHERE {_IS_COUNTRY} AND {_HAS_POPULATION}
    """,
    "covid_deaths",
)

_SUMMARY_TOTALS = f"""
SELECT location, sum(new_cases), CAST(sum(new_deaths) AS BIGINT)
FROM ({PANEL}) WHERE NOT {_IS_COUNTRY} GROUP BY ALL
"""

CONTINENT_TOTALS = f"""
SELECT * FROM ({_SUMMARY_TOTALS}) AS totals (location, total_infections, total_deaths)
WHERE location IN ('Africa', 'Asia', 'Europe', 'North America', 'Oceania', 'South America')
"""

INCOME_TOTALS = f"""
SELECT * FROM ({_SUMMARY_TOTALS}) AS totals (income_level, infections, deaths)
WHERE income_level IN ('High income', 'Upper middle income', 'Lower middle income', 'Low income')
"""

LOCATION_VACCINATIONS = (
    f"SELECT * FROM ({VACCINATIONS}) WHERE location = 'United States'"
)

JOINED_PANEL = f"""
SELECT * FROM ({PANEL}) JOIN ({VACCINATIONS}) USING (location, date) WHERE {_HAS_POPULATION}
"""

VACCINATED_VIEW = f"""
SELECT continent, location, date, population, new_vaccinations,
    CAST(sum(new_vaccinations) OVER so_far AS BIGINT) AS total_vaccinations
FROM ({JOINED_PANEL}) WHERE {_IS_COUNTRY}
WINDOW so_far AS (PARTITION BY location ORDER BY date RANGE UNBOUNDED PRECEDING)
"""

RUNNING_DOSES = f"SELECT * EXCLUDE (continent) FROM ({VACCINATED_VIEW})"

_DOSES_PER_PERSON_EXPR = """
CAST(total_vaccinations AS DOUBLE) / nullif(CAST(population AS DOUBLE), 0)
AS vaccinations_per_person
"""

DOSES_PER_PERSON = f"SELECT *, {_DOSES_PER_PERSON_EXPR} FROM ({RUNNING_DOSES})"

STAGED_DOSES = f"""
SELECT location, CAST(date AS TIMESTAMP) AS date,
    TRY_CAST(round(population) AS DECIMAL(18, 0)) AS population,
    TRY_CAST(new_vaccinations AS DECIMAL(18, 0)) AS new_vaccinations,
    TRY_CAST(total_vaccinations AS DECIMAL(18, 0)) AS total_vaccinations
FROM ({RUNNING_DOSES})
"""

DOSE_RANKING = _rank_sql(
    f"""
    SELECT location, population, total_vaccinations, {_DOSES_PER_PERSON_EXPR}
    FROM ({STAGED_DOSES}) QUALIFY date = max(date) OVER ()
    """,
    "vaccinations_per_person",
)

AGE_MORTALITY_VIEW = f"""
SELECT location, population, total_deaths, {_MORTALITY_RATE}, median_age, aged_65_older, aged_70_older
FROM ({JOINED_PANEL}) WHERE {_IS_COUNTRY} AND {_IS_LATEST_DATE}
"""

_COVERAGE = f"""
SELECT location, date, population, total_cases, total_deaths, {_FATALITY_RATE} AS death_percentage,
    new_vaccinations, people_vaccinated, people_fully_vaccinated, total_boosters,
    {_percentage_sql("people_vaccinated", "population")} AS percent_vaccinated,
    {_percentage_sql("people_fully_vaccinated", "population")} AS percent_fully_vaccinated
FROM ({JOINED_PANEL})
"""

MATCHING_COVERAGE_VIEW = f"{_COVERAGE} WHERE contains(location, 'States')"

COUNTRY_COVERAGE_VIEW = f"{_COVERAGE} WHERE {_IS_COUNTRY}"

AGE_MORTALITY_FIT = union_all(f"""
    SELECT '{measure}' AS age_measure, count(*) AS n,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
        {pearson("x", "y")} AS corr
    FROM (
        SELECT {measure} AS x, population_dead_from_covid_percentage AS y
        FROM ({AGE_MORTALITY_VIEW})
    )
    WHERE x IS NOT NULL AND y IS NOT NULL
    """ for measure in ("median_age", "aged_65_older", "aged_70_older"))

PANEL_CHECKS = f"""
WITH days AS (
    SELECT location, date, count(*) AS n, max(total_cases) AS total
    FROM ({PANEL}) WHERE date IS NOT NULL GROUP BY ALL
),
dose_days AS (SELECT DISTINCT location, date FROM epi_vaccinations WHERE date IS NOT NULL),
falls AS (
    SELECT location FROM days WHERE total IS NOT NULL
    QUALIFY total < lag(total) OVER (PARTITION BY location ORDER BY date)
),
unreadable AS (
    SELECT location FROM epi_deaths
    WHERE new_deaths IS NOT NULL AND {parse_bigint("new_deaths")} IS NULL
        OR total_deaths IS NOT NULL AND {parse_bigint("total_deaths")} IS NULL
),
deaths_only AS (SELECT location FROM days ANTI JOIN dose_days USING (location, date)),
doses_only AS (SELECT location FROM dose_days ANTI JOIN days USING (location, date)),
places (place) AS (SELECT location FROM epi_deaths UNION SELECT location FROM epi_vaccinations)
SELECT place AS location,
    (SELECT count(*) FROM epi_deaths WHERE location = place) AS n_rows,
    (SELECT count(*) FROM unreadable WHERE location = place) AS n_bad_counts,
    (SELECT count(*) FROM days WHERE location = place AND n > 1) AS n_repeated_dates,
    (SELECT coalesce(max(date) - min(date) + 1 - count(*), 0) FROM days WHERE location = place)
        AS n_missing_days,
    (SELECT count(*) FROM falls WHERE location = place) AS n_falling_totals,
    (SELECT count(*) FROM deaths_only WHERE location = place) AS n_deaths_only,
    (SELECT count(*) FROM doses_only WHERE location = place) AS n_vaccinations_only,
    EXISTS (SELECT * FROM days WHERE location = place AND {_IS_LATEST_DATE}) AS reports_latest
FROM places WHERE place IS NOT NULL
"""

REPORT_ROW_COUNTS = union_all(
    f"""
    SELECT '{report}' AS report, count(*) AS n_rows, CAST({extract_no} AS INTEGER) AS extract_no
    FROM ({query})
    """
    for report, query, extract_no in [
        ("epi_panel", PANEL, "NULL"),
        ("epi_global_totals", GLOBAL_TOTALS, 1),
        ("epi_world_daily", WORLD_DAILY, "NULL"),
        ("epi_fatality_daily", FATALITY_DAILY, "NULL"),
        ("epi_fatality_location", LOCATION_FATALITY, "NULL"),
        ("epi_fatality_ranking", FATALITY_RANKING, "NULL"),
        ("epi_population_impact", POPULATION_IMPACT, 3),
        ("epi_infected_daily", INFECTED_DAILY, 4),
        ("epi_infected_ranking", INFECTED_RANKING, "NULL"),
        ("epi_mortality_ranking", MORTALITY_RANKING, "NULL"),
        ("epi_death_count_ranking", DEATH_COUNT_RANKING, "NULL"),
        ("epi_continent_totals", CONTINENT_TOTALS, 2),
        ("epi_income_totals", INCOME_TOTALS, "NULL"),
        ("epi_location_vaccinations", LOCATION_VACCINATIONS, "NULL"),
        ("epi_joined_panel", JOINED_PANEL, "NULL"),
        ("epi_vaccinations_per_person", DOSES_PER_PERSON, "NULL"),
        ("epi_vaccination_ranking", DOSE_RANKING, "NULL"),
        ("epi_view_vaccinated", VACCINATED_VIEW, "NULL"),
        ("epi_view_age_mortality", AGE_MORTALITY_VIEW, "NULL"),
        ("epi_view_matching_locations", MATCHING_COVERAGE_VIEW, "NULL"),
        ("epi_view_countries", COUNTRY_COVERAGE_VIEW, "NULL"),
    ]
)

_FORWARD_FILL_COLUMNS = ("continent", "population", "total_cases", "total_deaths")
_DAILY_MAX_EXPRS = ", ".join(f"max({name}) AS {name}" for name in _FORWARD_FILL_COLUMNS)
_FORWARD_FILL_EXPRS = ", ".join(
    f"last({name} IGNORE NULLS) OVER history AS {name}"
    for name in _FORWARD_FILL_COLUMNS
)

REPAIRED_PANEL = f"""
WITH reports AS ({PANEL}),
calendar AS (
    SELECT location, CAST(unnest(
        generate_series(min(date), (SELECT max(date) FROM reports), INTERVAL 1 DAY)
    ) AS DATE) AS date
    FROM reports WHERE location IS NOT NULL GROUP BY location
),
days AS (
    SELECT location, date, {_DAILY_MAX_EXPRS}, count(reports.date) AS n_reports
    FROM calendar LEFT JOIN reports USING (location, date) GROUP BY location, date
),
filled AS (
    SELECT location, date, {_FORWARD_FILL_EXPRS}, n_reports
    FROM days WINDOW history AS (PARTITION BY location ORDER BY date)
)
SELECT location, date, continent, population,
    total_cases - lag(total_cases) OVER history AS new_cases, total_cases,
    total_deaths - lag(total_deaths) OVER history AS new_deaths, total_deaths, n_reports
FROM filled WINDOW history AS (PARTITION BY location ORDER BY date)
"""

_BEFORE_LAST_DAY = "date IS NULL OR date < (SELECT max(date) FROM main.epi_deaths)"

LIVE_VIEW_SUMMARIES = union_all(
    f"""
    WITH epi_deaths AS (SELECT * FROM main.epi_deaths WHERE {date_filter}),
        epi_vaccinations AS (SELECT * FROM main.epi_vaccinations WHERE {date_filter})
    SELECT '{stage}' AS stage, '{name}' AS view_name, count(*) AS n_rows,
        count({measure}) AS n_values, CAST(sum({measure}) AS DECIMAL(38, 0)) AS measure_sum
    FROM ({query})
    """
    for stage, date_filter in [("published", _BEFORE_LAST_DAY), ("extended", "true")]
    for name, query, measure in [
        ("epi_view_vaccinated", VACCINATED_VIEW, "total_vaccinations"),
        ("epi_view_age_mortality", AGE_MORTALITY_VIEW, "total_deaths"),
        ("epi_view_matching_locations", MATCHING_COVERAGE_VIEW, "total_deaths"),
        ("epi_view_countries", COUNTRY_COVERAGE_VIEW, "total_deaths"),
    ]
)
