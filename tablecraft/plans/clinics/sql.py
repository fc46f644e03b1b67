"""DuckDB reference queries for the clinic analyses, written for readability rather than scale."""

_PROPORTION_EXPR = "deaths / nullif(births, 0) AS proportion_deaths"

YEARLY_RATES = f"SELECT *, {_PROPORTION_EXPR} FROM clinic_yearly"

MONTHLY_RATES = f"SELECT *, {_PROPORTION_EXPR} FROM clinic_monthly"

BEFORE_AND_AFTER = f"""
SELECT *,
    CASE date < DATE '1847-06-01' WHEN true THEN 'before' WHEN false THEN 'after' END AS period
FROM ({MONTHLY_RATES})
"""

VALID_MONTHS = f"""
SELECT clinic, date, proportion_deaths, period FROM ({BEFORE_AND_AFTER})
WHERE date IS NOT NULL AND proportion_deaths IS NOT NULL
"""

_EFFECT_AGGREGATES = """
    count(*) FILTER (period = 'before') AS n_before,
    count(*) FILTER (period = 'after') AS n_after,
    avg(proportion_deaths) FILTER (period = 'before') AS mean_before,
    avg(proportion_deaths) FILTER (period = 'after') AS mean_after,
    mean_after - mean_before AS mean_diff
"""

POOLED_EFFECT = f"SELECT {_EFFECT_AGGREGATES} FROM ({VALID_MONTHS})"

EFFECT_PER_CLINIC = f"""
SELECT clinic, {_EFFECT_AGGREGATES} FROM ({VALID_MONTHS}) WHERE clinic IS NOT NULL GROUP BY clinic
"""

CHANGE_POINTS = f"""
WITH months AS ({VALID_MONTHS}),
sides AS (
    SELECT clinic, change_date, date < change_date AS is_before, count(*) AS n,
        avg(proportion_deaths) AS mean, count(*) * var_pop(proportion_deaths) AS squares
    FROM (SELECT DISTINCT clinic, date AS change_date FROM months) JOIN months USING (clinic)
    GROUP BY ALL HAVING n >= 6
),
best AS (
    SELECT clinic, change_date, max(mean) FILTER (is_before) AS mean_before,
        max(mean) FILTER (NOT is_before) AS mean_after
    FROM sides GROUP BY clinic, change_date HAVING count(*) = 2
    QUALIFY sum(squares) <= min(sum(squares)) OVER (PARTITION BY clinic) + 1e-12
)
SELECT * FROM best QUALIFY change_date = min(change_date) OVER (PARTITION BY clinic)
"""

RATE_COMPARISON = """
WITH years AS (
    SELECT clinic, year, sum(births) AS births, sum(deaths) AS deaths FROM clinic_yearly
    WHERE COLUMNS(*) IS NOT NULL AND births > 0 GROUP BY clinic, year
),
gaps AS (
    SELECT own.clinic, own.deaths / own.births - sum(other.deaths) / sum(other.births) AS gap
    FROM years AS own JOIN years AS other USING (year) WHERE own.clinic <> other.clinic
    GROUP BY own.clinic, year, own.deaths, own.births
)
SELECT clinic, count(*) AS n_years, count(*) FILTER (gap > 0) AS n_years_above,
    avg(gap) AS mean_gap, bool_and(gap > 0) AS always_above
FROM gaps GROUP BY clinic
"""

TWO_CLINIC_COMPARISON = """
WITH rates AS (
    SELECT year, clinic, CAST(sum(deaths) AS DOUBLE) / nullif(sum(births), 0) AS proportion
    FROM clinic_yearly
    WHERE clinic IN ('clinic 1', 'clinic 2') AND year + births + deaths IS NOT NULL
    GROUP BY year, clinic
)
SELECT year, max(proportion) FILTER (clinic = 'clinic 1') AS proportion_1,
    max(proportion) FILTER (clinic = 'clinic 2') AS proportion_2, proportion_1 - proportion_2 AS gap
FROM rates GROUP BY year
"""
