"""Merge-on-read tables that apply batches of changes without rewriting existing data.

Each batch is written as one delta commit, and readers merge the commits. Batch numbers that are
already committed are skipped, so replaying a batch after a restart is idempotent. Rows are sorted
by the lookup key that later batches use, so Parquet statistics can prune non-matching pages.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from tablecraft.files import Location, write_table
from tablecraft.operators.cleaning import keep_last
from tablecraft.operators.joins import broadcast_if_small, lookup_join
from tablecraft.operators.reshaping import union_by_name
from tablecraft.scratch import checkpoint
from tablecraft.sources.outputs import Commit, OutputFolder

BATCH_NO = "_batch_no"
MAX_DELTAS = 16

_DELETED = "_deleted"
_ROWS = "rows"

# Keep pages small, since lookups read whole pages.
_PARQUET_OPTIONS = {"parquet.page.row.count.limit": "512"}

# Push down equality predicates for up to this many keys; above that, use their min/max range.
_MAX_PUSHDOWN_KEYS = 128


class IncrementalTable:
    """An append-only table whose rows are never rewritten.

    ``sort_columns`` should start with the column that ``matching`` filters on.
    """

    def __init__(
        self, spark: SparkSession, path: str, sort_columns: Sequence[str] = ()
    ) -> None:
        self._folder = OutputFolder(spark, path)
        self._order = sort_columns
        self._reader = spark.read

    def merge(self, changes: DataFrame) -> DataFrame:
        """Resolve ``changes`` to the current rows, keeping the same columns."""
        return changes

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._folder.current())

    def last_batch(self) -> int:
        """Return the latest committed batch number."""
        return self._folder.latest().number

    def has_batch(self, batch_no: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return any(commit.number >= batch_no for commit in self._folder.current())

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        with self._folder.commit() as commit:
            self._write(commit, df)

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append a batch, unless ``batch_no`` or a later batch is already committed."""
        if batch_no is not None and self.has_batch(batch_no):
            return
        self._compact()
        with self._folder.commit(full=False, number=batch_no) as commit:
            self._write(commit, df)

    def newest(self) -> DataFrame:
        """Return the rows of the latest batch."""
        return self._reader.parquet(self._folder.latest().location(_ROWS)).drop(
            BATCH_NO
        )

    def changes(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the unmerged rows with their batch numbers.

        ``matching`` is an optional single-column DataFrame of key values to filter on.
        """
        df = self._reader.parquet(*self._folder.locations(_ROWS))
        if matching is None:
            return df
        (key,), lookup_keys = matching.columns, checkpoint(matching.distinct())
        candidates = df.filter(_build_pushdown_filter(lookup_keys, key))
        return lookup_join(
            candidates, broadcast_if_small(lookup_keys), [key], "left_semi"
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``matching`` on an immutable column."""
        return self.merge(self.changes(matching)).drop(BATCH_NO, _DELETED)

    def _compact(self) -> None:
        """Do nothing, since an append-only table has no superseded rows to remove."""

    def _write(self, commit: Commit, df: DataFrame) -> None:
        if BATCH_NO not in df.columns:
            df = df.withColumn(BATCH_NO, lit(commit.number).cast("bigint"))
        if self._order:
            # Rebalancing colocates each key in one file, unless skew forces it to be split.
            df = df.hint("rebalance", self._order[0]).sortWithinPartitions(*self._order)
        written_df = write_table(df, commit.location(_ROWS), **_PARQUET_OPTIONS)
        # Cache the schema so that later reads skip the schema inference job.
        self._reader = self._reader.schema(written_df.schema)


class MergedTable(IncrementalTable):
    """Base class for tables that define how later rows supersede earlier ones.

    The table is compacted once it has at least ``max_deltas`` deltas whose total size exceeds
    that of the last full commit. This keeps write amplification bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_columns: Sequence[str] = (),
        max_deltas: int = MAX_DELTAS,
    ) -> None:
        super().__init__(spark, path, sort_columns)
        self._max_deltas = max_deltas

    def _compact(self) -> None:
        commits = self._folder.current()
        if sum(not commit.full for commit in commits) < self._max_deltas:
            return
        sizes = {
            commit: Location(commit.spark, commit.path).size() for commit in commits
        }
        if sum(-size if commit.full else size for commit, size in sizes.items()) > 0:
            with self._folder.commit(number=commits[-1].number) as compacted:
                self._write(compacted, self.merge(self.changes()))


class KeyedTable(MergedTable):
    """An upsert table that keeps the row from the latest batch for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_deltas: int = MAX_DELTAS,
    ) -> None:
        super().__init__(spark, path, keys, max_deltas)
        self._keys = keys

    def merge(self, changes: DataFrame) -> DataFrame:
        is_active = ~col(_DELETED)
        return keep_last(changes, self._keys, struct(BATCH_NO, is_active)).filter(
            is_active
        )

    def append(
        self,
        df: DataFrame,
        batch_no: int | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``delete`` and then upsert ``df``, in one atomic commit."""
        changes = df.withColumn(_DELETED, lit(False))
        if delete is not None:
            changes = union_by_name(
                [changes, delete.select(*self._keys, lit(True).alias(_DELETED))]
            )
        super().append(changes, batch_no)


class UnsortedKeyedTable(KeyedTable):
    """A keyed table that is only read by full scan, so writes skip the shuffle by key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path, keys)
        self._order = ()


class CounterTable(MergedTable):
    """A table with one row per key, where ``n`` is summed across all batches."""

    def merge(self, changes: DataFrame) -> DataFrame:
        keys = changes.drop("n", BATCH_NO).columns
        return changes.groupBy(keys).agg(
            F.sum("n").alias("n"), F.max(BATCH_NO).alias(BATCH_NO)
        )


def _build_pushdown_filter(lookup_keys: DataFrame, key: str) -> Column:
    """Build a predicate for Parquet page pruning that matches at least all ``lookup_keys``."""

    def to_typed_literal(value: str | None) -> Column:
        return lit(value).cast(lookup_keys.schema[key].dataType)

    key_rows = lookup_keys.select(col(key).cast("string")).head(_MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) <= _MAX_PUSHDOWN_KEYS:
        return reduce(
            or_,
            (col(key).eqNullSafe(to_typed_literal(value)) for (value,) in key_rows),
            lit(False),
        )
    bounds = lookup_keys.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).first()
    return col(key).between(*map(to_typed_literal, bounds)) | isnull(key)
