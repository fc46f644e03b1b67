"""DuckDB SQL fragments shared across subject areas."""

from collections.abc import Iterable

DECIMAL_PATTERN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"
NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'NULL')"


def parse_bigint(text: str) -> str:
    """Return SQL that parses a decimal string as a bigint, truncating the fractional part."""
    return (
        f"CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) "
        f"THEN TRY_CAST(split_part({text}, '.', 1) AS BIGINT) END"
    )


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null in a double expression."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def pearson(x: str, y: str) -> str:
    """Return SQL for Pearson's r over non-null pairs, yielding null if either input is constant."""
    return f"CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({y}, {x}) END"


def union_all(statements: Iterable[str]) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
