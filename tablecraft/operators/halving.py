"""Exact divide-and-conquer combination counts for baskets that are too long to enumerate.

Recursively halving a basket's position range gives spans of 2 ** ``level`` positions. Each
combination crosses the midpoint of exactly one span, where its count is the count of its prefix in
the left half times the count of its suffix in the right half. The cost therefore scales with the
number of lines and distinct items, not with the number of line combinations.

Input lines have ``basket``, ``position``, ``item``, ``origin`` (the basket's first position) and
``depth`` (the number of halvings needed to separate all of the basket's positions).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    explode,
    lit,
    sequence,
    shiftright,
)

from tablecraft.operators.joins import salted_join
from tablecraft.operators.reshaping import union_by_name
from tablecraft.scratch import checkpoint


def count_combinations(lines: DataFrame, size: int) -> DataFrame:
    """Return partial counts ``n`` by ``basket`` for combinations (``items``) of length ``size``."""
    crossing_counts = _singleton_combinations(lines)
    span_counts = {}
    for length in range(2, size + 1):
        span_counts[length - 1] = checkpoint(
            _expand_to_enclosing_spans(crossing_counts)
        )
        crossing_counts = union_by_name(
            _join_span_halves(span_counts[split], span_counts[length - split])
            for split in range(1, length)
        )
    return crossing_counts


def count_pairs_involving(lines: DataFrame, predicate: Column) -> DataFrame:
    """Return partial counts for the pairs in which at least one line satisfies ``predicate``.

    Pairs of two non-matching lines are never generated.
    """
    matched, unmatched = (
        checkpoint(
            _expand_to_enclosing_spans(_singleton_combinations(lines.filter(condition)))
        )
        for condition in (predicate, ~predicate)
    )
    return union_by_name(
        [
            _join_span_halves(matched, union_by_name([matched, unmatched])),
            _join_span_halves(unmatched, matched),
        ]
    )


def _singleton_combinations(lines: DataFrame) -> DataFrame:
    """Convert each line to a single-item combination in its own level-0 span."""
    return lines.select(
        "basket",
        "depth",
        lit(0).alias("level"),
        (col("position") - col("origin")).alias("span"),
        array("item").alias("items"),
        lit(1).alias("n"),
    )


def _expand_to_enclosing_spans(crossing_counts: DataFrame) -> DataFrame:
    """Count each combination in its own span and all enclosing spans below the full basket."""
    level_offsets = explode(sequence(lit(0), col("depth") - col("level") - 1))
    return (
        crossing_counts.filter(col("level") < col("depth"))
        .withColumn("steps", level_offsets)
        .groupBy(
            "basket",
            "depth",
            (col("level") + col("steps")).alias("level"),
            call_function("shiftright", col("span"), col("steps")).alias("span"),
            "items",
        )
        .agg(F.sum("n").alias("n"))
    )


def _join_span_halves(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join the prefixes in each span's left half to the suffixes in its right half."""
    join_keys = ["basket", "depth", "level", "span"]

    def select_half(counts: DataFrame, side: int, name: str) -> DataFrame:
        return counts.filter(col("span").bitwiseAND(1) == side).select(
            "basket",
            "depth",
            (col("level") + 1).alias("level"),
            shiftright("span", 1).alias("span"),
            col("items").alias(name),
            col("n").alias(f"n_{name}"),
        )

    return salted_join(
        select_half(prefixes, 0, "head"), select_half(suffixes, 1, "tail"), join_keys
    ).select(
        *join_keys,
        concat("head", "tail").alias("items"),
        (col("n_head") * col("n_tail")).alias("n"),
    )
