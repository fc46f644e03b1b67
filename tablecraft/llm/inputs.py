"""Input tables for the corpus queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType, StringType

from tablecraft.sources.tables import Source, build_schema, require_columns


class CorpusTable(Source):
    """A source that preserves stored column names, so ``_text`` is never renamed to ``text``."""

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` and cast the schema's columns to their declared types."""
        df = spark.read.parquet(self.path_in(data_dir))
        require_columns(df, self.schema)
        return df.withColumns(
            {f.name: col(f.name).try_cast(f.dataType) for f in self.schema}
        )


DOCUMENTS = CorpusTable("documents", build_schema(doc_id=LongType(), text=StringType()))
LABELS = CorpusTable("labels", build_schema(doc_id=LongType(), toxic=IntegerType()))
PAGES = CorpusTable(
    "pages", build_schema(page_id=LongType(), url=StringType(), html=StringType())
)
CONVERSATIONS = CorpusTable(
    "conversations",
    build_schema(
        conv_id=LongType(), turn=LongType(), role=StringType(), text=StringType()
    ),
)

# The ``embedding`` column keeps its stored type: an array of floats or doubles.
EMBEDDINGS = CorpusTable("embeddings", build_schema(vec_id=LongType()))
