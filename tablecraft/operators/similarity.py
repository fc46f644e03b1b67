"""Edit-distance similarity join that avoids comparing all pairs of rows.

Each string is split into segments. ``d`` edits change at most ``d`` segments, and the rest appear in
the edited string, shifted by the characters inserted or deleted before them. Each string is
therefore indexed by one signature for every way of omitting ``d`` segments, and probes that index
at every possible shift. Only rows that share a signature are compared, with no false negatives.
"""

import itertools
import json
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    from_json,
    greatest,
    least,
    levenshtein,
    lit,
    transform,
    xxhash64,
)

from tablecraft.functions.nulls import all_present
from tablecraft.functions.numbers import integer_divide
from tablecraft.operators.cleaning import find_duplicate_key_rows
from tablecraft.operators.joins import salted_join, get_shuffle_partitions
from tablecraft.scratch import checkpoint

# For blocks of up to this many rows, comparing all pairs is cheaper than computing signatures.
SMALL_BLOCK_ROWS = 32

# The segment count is increased while the comparisons per row exceed this budget. Shorter segments
# distinguish strings with a long common substring, but need more signatures.
_PIECES_PER_EDIT = (3, 6, 12)
_COMPARISONS_PER_ROW = 2000


def find_similar_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    id_col: str,
    text: str,
    max_distance: int,
    small_block_rows: int = SMALL_BLOCK_ROWS,
) -> DataFrame:
    """Find pairs of rows whose ``text`` values are within ``max_distance`` edits.

    Returns ``block_cols``, ``id_col``, the higher ``other_id`` and their edit ``distance``. Rows
    are paired only if they have non-null text and equal, non-null blocking keys.
    """
    rows = checkpoint(
        df.filter(all_present(*block_cols, text)).select(*block_cols, id_col, text)
    )
    pairable = checkpoint(find_duplicate_key_rows(rows, block_cols))
    is_small = col("n_with_key") <= small_block_rows
    small, large = (
        pairable.filter(cond).select(rows.columns) for cond in (is_small, ~is_small)
    )

    aliases = {id_col: "other_id", text: "_other_text"}
    candidates = small.join(small.withColumnsRenamed(aliases), list(block_cols))
    if not large.isEmpty():
        repartitioned = large.repartition(
            get_shuffle_partitions(df.sparkSession), id_col
        )
        index, probes = _build_signature_tables(
            repartitioned, block_cols, text, max_distance
        )
        matches = salted_join(
            index, probes.withColumnsRenamed(aliases), [*block_cols, "_signature"]
        )
        candidates = candidates.unionByName(matches.drop("_signature"))

    distance = levenshtein(text, "_other_text", max_distance)
    return (
        candidates.filter((col(id_col) != col("other_id")) & (distance >= 0))
        .select(
            *block_cols,
            least(id_col, "other_id").alias(id_col),
            greatest(id_col, "other_id").alias("other_id"),
            distance.alias("distance"),
        )
        .distinct()
    )


def _build_signature_tables(
    df: DataFrame, block_cols: Sequence[str], text: str, edits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index and probe sides of the join, each with one row per input row and signature."""

    def with_signatures(n_segments: int, max_shift: int) -> DataFrame:
        signatures = _signatures(
            col(text), n_segments, _alignments(n_segments, edits, max_shift)
        )
        return checkpoint(df.withColumn("_signature", explode(signatures)))

    max_comparisons = _COMPARISONS_PER_ROW * df.count()
    for n_segments in (per_edit * max(edits, 1) for per_edit in _PIECES_PER_EDIT):
        index = with_signatures(n_segments, max_shift=0)
        bucket_sizes = index.groupBy(*block_cols, "_signature").count()
        if bucket_sizes.agg(F.sum(col("count") ** 2)).first()[0] <= max_comparisons:
            break
    return index, with_signatures(n_segments, max_shift=edits)


def _alignments(n_segments: int, edits: int, max_shift: int) -> Iterator[dict]:
    """Yield every alignment that modifies ``edits`` segments without shortening the string.

    The total absolute length change of the modified segments is at most ``max_shift``. ``growth``
    is the net length change, and ``runs`` lists the runs of unchanged segments with their shifts.
    """
    length_changes = [
        deltas
        for deltas in itertools.product(range(-max_shift, max_shift + 1), repeat=edits)
        if sum(map(abs, deltas)) <= max_shift and sum(deltas) >= 0
    ]
    for edited_segments in itertools.combinations(range(n_segments), edits):
        run_bounds = list(itertools.pairwise([-1, *edited_segments, n_segments]))
        for deltas in length_changes:
            runs = [
                {"first": left + 1, "end": right, "shift": sum(deltas[:i])}
                for i, (left, right) in enumerate(run_bounds)
            ]
            yield {"growth": sum(deltas), "runs": runs}


def _signatures(text: Column, n_segments: int, alignments: Iterator[dict]) -> Column:
    """Hash the unchanged runs of each alignment, to match strings of equal or shorter length."""

    def hash_alignment(alignment: Column) -> Column:
        length = F.length(text) - alignment["growth"]
        runs = alignment["runs"]

        def extract_run(run: Column) -> Column:
            start, stop = (
                integer_divide(length * run[k], n_segments) for k in ("first", "end")
            )
            return text.substr(start + run["shift"] + 1, stop - start)

        return xxhash64(length, runs["end"], transform(runs, extract_run))

    alignment_array = from_json(
        lit(json.dumps(list(alignments))),
        "array<struct<growth: int, runs: array<struct<first: int, end: int, shift: int>>>>",
    )
    return array_distinct(transform(alignment_array, hash_alignment))
