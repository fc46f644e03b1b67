"""End-to-end tests for the corpus pipeline on synthetic documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tablecraft.llm.inputs import DOCUMENTS, LABELS
from tablecraft.scratch import write_scratch_table

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def write_tables(spark, data_dir, texts, labels):
    rows = [(doc_id, text, None, text and len(text) or 0) for doc_id, text in texts]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    conflicting_columns = [
        "score",
        "fingerprint",
        "passages",
        "_passages_0",
        "_key_0",
        "n_words",
        "_text",
    ]
    docs_df.withColumns(dict.fromkeys(conflicting_columns, lit("own"))).write.parquet(
        DOCUMENTS.path_in(data_dir)
    )
    spark.createDataFrame(labels, LABELS.schema).write.parquet(LABELS.path_in(data_dir))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)

    def make_text(n_words):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))

    text_by_id = {doc_id: f"{make_text(40)}\n{make_text(40)}" for doc_id in range(400)}
    text_by_id |= {
        doc_id: text_by_id[doc_id] + " grobnik" * 3 for doc_id in range(0, 400, 10)
    }
    text_by_id |= {
        400: make_text(20_000),
        401: text_by_id[1],
        403: None,
        404: "",
        None: make_text(30),
    }
    embedded_passage, standalone_passage = (
        " ".join(text_by_id[doc_id].split()[10:70]) for doc_id in (2, 400)
    )
    return text_by_id | {
        402: text_by_id[400] + " more",
        405: f"before {embedded_passage} after",
        406: standalone_passage,
    }


def test_each_stage_produces_expected_rows_and_preserves_schema(
    spark, tmp_path, texts, word_vocabulary
):
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(300)]
    write_tables(spark, str(tmp_path), [*texts.items(), (3, texts[3])], labels)
    docs_df = DOCUMENTS.load(spark, str(tmp_path))
    expected = dict(texts)
    dropped_ids_by_stage = [range(0, 400, 10), [401, 402, 404], [406]]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        result_df = write_scratch_table(stage(spark, docs_df, str(tmp_path)), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        expected |= {405: "before after"} if name == "substring_dedup" else {}
        assert result_df.dtypes == docs_df.dtypes
        assert {row.doc_id: row.text for row in result_df.collect()} == expected
        docs_df = result_df
    assert docs_df.count() == len(expected)
    assert all(
        row.n_chars == len(row.text or "") and row.passages == "own"
        for row in docs_df.collect()
    )

    actual = {doc_id: [] for doc_id in expected}
    for row in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .orderBy("piece")
        .collect()
    ):
        actual[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert actual == {
        doc_id: [*word_vocabulary.ids(text), 0] for doc_id, text in expected.items()
    }


def test_empty_input_produces_no_sequences(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
