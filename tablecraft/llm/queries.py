"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    crc32,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tablecraft.llm.bpe import BytePairCodec
from tablecraft.llm.documents import normalize_whitespace
from tablecraft.llm.html_text import extract_main_text
from tablecraft.llm.inputs import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tablecraft.llm.neighbours import HilbertCurveSearch
from tablecraft.llm.packing import chunk_documents, pack
from tablecraft.llm.passages import remove_repeated_passages
from tablecraft.llm.simhash import SimHash
from tablecraft.llm.tokens import tokenizer_path
from tablecraft.llm.top_k import exact_top_k, quantise
from tablecraft.llm.toxicity import THRESHOLD, ToxicityModel, ToxicityTrainer

# Tokenizer files: a lossless byte-level BPE, and a lowercasing BPE with end-of-word markers.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id among its near duplicates."""
    groups = SimHash().groups(DOCUMENTS.load(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = PAGES.load(spark, data_dir).select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 by inner product for every 100th vector, quantised to steps of 1/1024."""
    vectors = EMBEDDINGS.load(spark, data_dir).withColumn(
        "embedding", quantise("embedding", 1024)
    )
    return exact_top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th vector using Hilbert curve search."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    return (
        HilbertCurveSearch()
        .nearest(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)
        .found
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` flags the 20% excluded from training."""
    docs = DOCUMENTS.load(spark, data_dir)
    score = train_on_labels(docs, LABELS.load(spark, data_dir)).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of the remaining text."""
    docs = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "passages.n_words",
        "passages.n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    encoded = DOCUMENTS.load(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join("ids", ","), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's placement and token checksum."""
    codec = BytePairCodec(spark, tokenizer_path(WORD_TOKENIZER))
    pieces = chunk_documents(DOCUMENTS.load(spark, data_dir), codec)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def is_held_out() -> Column:
    """Return a predicate for the 20% evaluation holdout; documents with a null id are not held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the training split; non-toxic labels are used only to estimate the class prior."""
    train_labels = labels.filter(
        ~is_held_out() & isnotnull("doc_id") & col("toxic").isin(0, 1)
    )
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    positive_labels = train_labels.filter(col("toxic") == 1)
    return ToxicityTrainer().fit(docs.filter(~is_held_out()), positive_labels, prior)
