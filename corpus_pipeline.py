"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``, and ``TOKENIZER_DIR`` points to
the directory of the tokenizer file. Each stage reads the full output of the previous stage.

All stages process texts of any length without truncation and return empty output for empty input.
Only ``doc_id`` and ``text`` affect the logic; the first three stages pass all other columns
through, regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablecraft.llm.bpe import BytePairCodec
from tablecraft.llm.documents import unique_column_name
from tablecraft.llm.inputs import DOCUMENTS, LABELS
from tablecraft.llm.packing import chunk_documents, pack
from tablecraft.llm.passages import remove_repeated_passages
from tablecraft.llm.queries import WORD_TOKENIZER, train_on_labels
from tablecraft.llm.simhash import SimHash
from tablecraft.llm.tokens import tokenizer_path
from tablecraft.scratch import write_scratch_table
from tablecraft.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the confirmed toxic ids.

    Each row is scored on its text alone, even if its id is null or duplicated. Null or empty text
    gets the lowest score, and rows scoring exactly 0.5 are dropped. If there are no toxic examples,
    all rows are kept.
    """
    return train_on_labels(docs, LABELS.load(spark, sf_dir)).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Null ids sort last, ties are broken by text hash, and identical rows are deduplicated. Null and
    blank texts form a single cluster.
    """
    return SimHash(shingle_words=3, max_distance=3).drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Null or empty texts and rows with a null id are
    unchanged. Rows that share an id are not matched against each other, and identical rows are
    deduplicated.
    """
    report_name = unique_column_name(docs, "passages")
    report = col(report_name)
    deduped_df = remove_repeated_passages(docs, report_column=report_name)
    is_modified = report["n_removed"] > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )
    return deduped_df.filter(
        ~is_modified | (report["n_removed"] < report["n_words"])
    ).drop(report_name)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence.

    Null or empty text yields one chunk containing only the end-of-text token. Every row is packed,
    even if its id is null or duplicated, and chunks of equal length are placed in storage order.
    """
    return pack(
        chunk_documents(docs, BytePairCodec(spark, tokenizer_path(WORD_TOKENIZER)))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the shared scratch directory."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of the documents and labels tables"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
