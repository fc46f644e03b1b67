"""Row-level null checks across multiple columns."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, isnull

from tablecraft.functions.columns import ColumnOrName


def all_present(*columns: ColumnOrName) -> Column:
    """Return true for rows where all the given columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def count_nulls(*columns: ColumnOrName) -> Column:
    """Count the nulls across the given columns in each row."""
    return reduce(operator.add, (isnull(column).cast("int") for column in columns))
