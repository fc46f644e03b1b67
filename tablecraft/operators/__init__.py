"""Domain-agnostic DataFrame operators.

All operators are designed for skewed data, where one key may account for a third of the rows:
groups are aggregated before the shuffle, and no window or array spans a group of unbounded size.
"""
