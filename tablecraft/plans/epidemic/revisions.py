"""Upsert corrections and late-arriving records into the stored deaths panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from tablecraft.operators.cleaning import keep_last
from tablecraft.operators.joins import broadcast_if_small, lookup_join
from tablecraft.plans.epidemic.panels import PANEL_KEY, cast_panel_types
from tablecraft.scratch import checkpoint
from tablecraft.sources.incremental import MAX_DELTAS, MergedTable
from tablecraft.sources.inputs import DEATHS


def conform_revisions(raw_revisions: DataFrame) -> DataFrame:
    """Conform raw revisions to the schema of the stored panel."""
    return cast_panel_types(raw_revisions).select(*DEATHS.schema.names, "revision_id")


class RevisedPanel(MergedTable):
    """Merge-on-read table of the typed panel plus ``revision_id`` (null for unrevised rows).

    Revisions are written as deltas. On read, the highest revision for a location and date replaces
    all other rows with that key, so ordering, batching and duplicates do not affect the result.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_deltas: int = MAX_DELTAS
    ) -> None:
        super().__init__(spark, path, ["date", "location"], max_deltas)

    def create(self, raw_deaths: DataFrame) -> None:
        """Initialize the table from a raw panel, replacing any existing data."""
        self.replace(
            conform_revisions(
                raw_deaths.withColumn("revision_id", lit(None).cast("bigint"))
            )
        )

    def revise(self, raw_revisions: DataFrame) -> None:
        """Apply a batch of raw revisions atomically."""
        self.append(conform_revisions(raw_revisions))

    def merge(self, changes: DataFrame) -> DataFrame:
        """Return the latest revision per key, plus the original rows for unrevised keys."""
        is_revision = isnotnull("revision_id")
        latest_revisions = checkpoint(
            keep_last(changes.filter(is_revision), PANEL_KEY, "revision_id")
        )
        revised_keys = broadcast_if_small(latest_revisions.select(PANEL_KEY))
        unrevised = lookup_join(
            changes.filter(~is_revision), revised_keys, PANEL_KEY, "left_anti"
        )
        return unrevised.unionByName(latest_revisions)
