"""Test the toxicity model on held-out documents. The toxic terms in this file are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from tablecraft.llm import queries
from tablecraft.llm.inputs import LABELS
from tablecraft.llm.toxicity import ToxicityModel, ToxicityTrainer
from tests.support import collect_rows

DOCS_SCHEMA = "doc_id long, text string"


def random_words(rng, count):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(count))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return docs and labels: 1,500 texts (every tenth toxic), then 750 toxic near-duplicates."""
    rng = random.Random(7)
    texts = [random_words(rng, 60) for _ in range(1500)]
    for doc_id in range(0, 1500, 10):
        texts[doc_id] += "".join(
            f" Grobnik{rng.choice(['s', 'ed', 'ish'])}!" for _ in range(3)
        )
    texts += [f"{texts[0]} {random_words(rng, 1)}" for _ in range(750)]
    labels = [(doc_id, int("Grobnik" in text)) for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    return docs, spark.createDataFrame(labels, LABELS.schema)


def test_held_out_recall_is_high_with_few_false_positives(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores = queries.toxicity_scores(spark, data_dir).join(
        LABELS.load(spark, data_dir), "doc_id"
    )
    positive_rates = dict(
        collect_rows(scores.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_training_on_capped_sample_learns_stem_despite_near_duplicates(spark, corpus):
    docs, labels = corpus
    trainer = ToxicityTrainer(max_positives=400, max_unlabelled=1200, max_terms=8)
    model = trainer.fit(docs, labels.filter("toxic = 1"), prior=0.4)
    non_toxic_prefix = docs.first().text.split(" Grobnik")[0]
    texts = [
        (1, "you GROBNIKKERS, grobnikly so"),
        (2, non_toxic_prefix),
        (3, "w1 " * 200_000 + "grobniks"),
    ]
    filtered = model.drop_toxic(spark.createDataFrame(texts, DOCS_SCHEMA))
    assert [row.doc_id for row in filtered.collect()] == [2, 3]


def test_training_ignores_held_out_labels_and_edge_case_rows(spark, corpus):
    docs, labels = corpus
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    null_labels = spark.createDataFrame([(None, 1), (1, None)], LABELS.schema)
    dirty_docs = docs.union(docs.limit(50)).union(
        spark.createDataFrame([(None, None)], DOCS_SCHEMA)
    )
    dirty_docs = dirty_docs.withColumns(
        dict.fromkeys(["id", "positive", "toxic"], lit("clash"))
    )
    model = queries.train_on_labels(
        dirty_docs, labels.withColumn("toxic", flipped).union(null_labels)
    )
    assert model.weights and model == queries.train_on_labels(docs, labels)


def test_score_handles_null_empty_and_long_texts(spark):
    texts = [None, "", " \n", "?!", "bad", "bad", "so " * 50_000 + "bad " * 2000]
    docs = spark.createDataFrame(
        [(text, "clash") for text in texts], "text string, score string"
    )
    scores = [
        score
        for (score,) in docs.select(
            ToxicityModel({"bad ": 4.0}, -3).score("text")
        ).collect()
    ]
    assert scores[:4] == pytest.approx([0.0474] * 4, abs=1e-4)
    assert 0.5 < scores[4] == scores[5] < scores[6] < 1


def test_model_without_positive_examples_drops_no_rows(spark):
    for rows in ([], [(1, "text"), (2, None)]):
        docs = spark.createDataFrame(rows, DOCS_SCHEMA)
        model = queries.train_on_labels(
            docs, spark.createDataFrame([(9, 1)], LABELS.schema)
        )
        assert collect_rows(model.drop_toxic(docs)) == rows


def test_positive_examples_without_text_produce_no_weights(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, None)], DOCS_SCHEMA)
    model = ToxicityTrainer().fit(docs, docs.limit(1), prior=0.1)
    assert model.weights == {} and model.drop_toxic(docs).count() == 3
