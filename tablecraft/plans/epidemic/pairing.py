"""Join the deaths and vaccinations panels, salting both sides to handle many-to-many skew.

A (location, date) key with m deaths rows and n vaccination rows produces m * n output rows from
very little input, so adaptive query execution (AQE) cannot detect the skew. Hot keys are split
into a grid of tiles: deaths rows are salted by grid row and replicated across columns, and
vaccination rows the reverse, so each pair matches in exactly one tile.

Grids are sized per location and week. Detecting hot keys with daily counts would shuffle as many
rows as the join itself, whereas weekly counts benefit from map-side aggregation.

The join is a single lazy SQL statement so that it can also define permanent views. No statistics
are precomputed or stored, so a view always reflects the current source tables.
"""

from pyspark.sql import DataFrame

from tablecraft.operators.joins import get_shuffle_partitions
from tablecraft.plans.epidemic.panels import PANEL_KEY

# Target rows per tile from each side of the join, per day spanned by the week's data.
TILE_ROWS = 256

# Maximum number of location-week grids sent to every task, ranked by the product of the two row
# counts. Keys in all other weeks are not salted.
_MAX_TILED_WEEKS = 1024

_WEEK_EXPR = "trunc(date, 'week') AS week"

# Derive the salt from scan position rather than row content, since rows may be exact duplicates.
_JOIN_SQL_TEMPLATE = """
WITH keyed_reports AS (
    SELECT * FROM {deaths}
    WHERE population IS NOT NULL AND location IS NOT NULL AND date IS NOT NULL
), keyed_doses AS (
    SELECT * FROM {vaccinations} WHERE location IS NOT NULL AND date IS NOT NULL
), days AS (
    SELECT location, date, count(report) AS n_reports, count(*) - count(report) AS n_doses,
        sum(doses) AS doses
    FROM (
        SELECT location, date, 1 AS report, CAST(NULL AS BIGINT) AS doses FROM keyed_reports
        UNION ALL SELECT location, date, NULL, {doses} FROM keyed_doses
    )
    GROUP BY location, date
    HAVING n_reports > 0 AND n_doses > 0
), weeks AS (
    SELECT location, week, count(report) AS n_reports, count(*) - count(report) AS n_doses,
        {tile_rows} * (datediff(max(date), min(date)) + 1) AS tile_rows
    FROM (
        SELECT location, date, {week}, 1 AS report FROM keyed_reports
        UNION ALL SELECT location, date, {week}, NULL FROM keyed_doses
    )
    GROUP BY location, week
    HAVING n_reports > 0 AND n_doses > 0
), grids AS (
    SELECT map_from_entries(collect_list(struct(struct(location, week), grid)))
    FROM (
        SELECT location, week, named_struct(
            'last_row', least(div(n_reports - 1, tile_rows), {most_tiles}),
            'last_column', least(div(n_doses - 1, tile_rows), {most_tiles})
        ) AS grid
        FROM weeks WHERE greatest(n_reports, n_doses) > tile_rows
        ORDER BY double(n_reports) * n_doses DESC, location, week LIMIT {tiled_weeks}
    )
), tiled_reports AS (
    SELECT * EXCEPT (_grid), explode(sequence(0, zeroifnull(_grid.last_column))) AS _column
    FROM (
        SELECT *, pmod(xxhash64(monotonically_increasing_id()), zeroifnull(_grid.last_row) + 1) _row
        FROM (SELECT *, {grid} AS _grid FROM keyed_reports)
    )
), tiled_doses AS (
    SELECT * EXCEPT (_grid), explode(sequence(0, zeroifnull(_grid.last_row))) AS _row
    FROM (
        SELECT *,
            pmod(xxhash64(monotonically_increasing_id()), zeroifnull(_grid.last_column) + 1) _column
        FROM (SELECT *, {grid} AS _grid FROM keyed_doses)
    )
), tiled_totals AS (
    SELECT location, date, _row, _column, total_vaccinations
    FROM (
        SELECT location, date, {grid} AS _grid,
            sum(n_reports * doses) OVER (PARTITION BY location ORDER BY date) AS total_vaccinations
        FROM days
    )
    LATERAL VIEW explode(sequence(0, zeroifnull(_grid.last_row))) AS _row
    LATERAL VIEW explode(sequence(0, zeroifnull(_grid.last_column))) AS _column
)
SELECT /*+ MERGE({merged}) */ * EXCEPT (_row, _column) FROM {joins}
"""


def build_join_sql(
    deaths: str, vaccinations: str, num_partitions: int, with_totals: bool = False
) -> str:
    """Build the SQL for ``joined`` over two typed relations with ``num_partitions`` partitions."""
    join_keys = "location, date, _row, _column"
    cte_names = ["tiled_reports", "tiled_doses", *["tiled_totals"] * with_totals]
    left_relation, *right_relations = (
        f"(SELECT /*+ REPARTITION({num_partitions}, {join_keys}) */ * FROM {cte}) {cte}"
        for cte in cte_names
    )
    return _JOIN_SQL_TEMPLATE.format(
        deaths=deaths,
        vaccinations=vaccinations,
        doses="new_vaccinations" if with_totals else "NULL",
        tile_rows=TILE_ROWS,
        most_tiles=8 * num_partitions,
        week=_WEEK_EXPR,
        tiled_weeks=_MAX_TILED_WEEKS,
        grid=f"try_element_at((SELECT * FROM grids), struct(location, {_WEEK_EXPR}))",
        merged=", ".join(cte_names[1:]),
        joins=" ".join(
            [
                left_relation,
                *(
                    f"JOIN {relation} USING ({join_keys})"
                    for relation in right_relations
                ),
            ]
        ),
    )


def joined(
    deaths: DataFrame, vaccinations: DataFrame, with_totals: bool = False
) -> DataFrame:
    """Inner join the panels on location and date, excluding rows with a null population.

    ``with_totals`` adds ``total_vaccinations``, the per-location running sum of
    ``new_vaccinations`` over all joined rows. It is computed from daily aggregates and is null
    until the first non-null value. Both inputs must be selections from stored tables so that their
    row order is deterministic.
    """
    vaccinations_df = vaccinations.drop(
        *(name for name in deaths.columns if name not in PANEL_KEY)
    )
    query = build_join_sql(
        "{deaths}", "{doses}", get_shuffle_partitions(deaths.sparkSession), with_totals
    )
    return deaths.sparkSession.sql(query, deaths=deaths, doses=vaccinations_df)
