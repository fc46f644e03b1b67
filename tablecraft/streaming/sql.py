"""DuckDB reference queries for the final state of live tables with no equivalent batch report."""

from tablecraft.plans.epidemic.sql import REVISED_PANEL, REVISIONS
from tablecraft.plans.sales.sql import CLEAN_LINES

HOURLY_REVENUE = f"""
SELECT city, date_trunc('hour', order_date) AS hour_start, count(*) AS n_lines,
    CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS quantity_ordered,
    coalesce(sum(revenue), 0) AS revenue
FROM ({CLEAN_LINES}) WHERE city IS NOT NULL AND order_date IS NOT NULL GROUP BY city, hour_start
"""

LATEST_STATUS = f"""
SELECT location, date, revision_id, total_cases, total_deaths,
    100 * CAST(total_deaths AS DOUBLE) / nullif(total_cases, 0) AS death_percentage
FROM ({REVISIONS})
QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC, revision_id DESC) = 1
"""

REVISED_WORLD_DAILY = f"""
SELECT date, sum(new_cases) AS world_new_cases, CAST(sum(new_deaths) AS BIGINT) AS world_new_deaths,
    100 * CAST(sum(new_deaths) AS DOUBLE) / nullif(sum(new_cases), 0) AS daily_death_percentage
FROM ({REVISED_PANEL}) WHERE continent IS NOT NULL GROUP BY date
"""
