"""Tests for passage deduplication against a reference that indexes every word window."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tablecraft.llm import passages, queries, sql
from tablecraft.llm.passages import remove_repeated_passages
from tests.support import assert_matches_sql, assert_same_rows, executed_plan, settings


def reference_retained_words(docs, window_words):
    min_doc_id_by_window, retained = {}, {}
    for doc_id, text in sorted(docs):
        words, removed_positions = text.encode().split(), set()
        for pos in range(len(words) - window_words + 1):
            if (
                min_doc_id_by_window.setdefault(
                    tuple(words[pos : pos + window_words]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(pos, pos + window_words))
        retained[doc_id] = len(words), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return retained


def test_sample_deduplication_matches_reference_sql(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result_df, sql.REPEATED_PASSAGES, sample_dir)


def test_small_blocks_match_reference_and_shuffle_text_once(spark):
    rng = random.Random(3)
    shared_passage = "a passage that a third of all documents share"
    docs = [
        (
            doc_id,
            " ".join(rng.choices("abcdefghijé", k=rng.randint(0, 40)))
            + f" {shared_passage}" * has_passage,
        )
        for doc_id, has_passage in enumerate([True, False, False] * 100, start=-20)
    ]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    result_df = remove_repeated_passages(docs_df, window_words=4, block_bytes=1000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        rows = result_df.collect()
    actual = {
        row.doc_id: (row.passages.n_words, row.text.encode().split()) for row in rows
    }
    assert actual == reference_retained_words(docs, 4)
    assert (
        executed_plan(result_df).split("Initial Plan")[0].count("ReusedExchange") == 2
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, " a b  c\nd ", "first"),
        (1, " a b  c\nd ", "first"),
        (1, "a b c", "same id"),
        (2, "x\ny a\tb c\n\nz  A b c b c d", "two runs"),
        (3, "b c d", "all"),
        (4, "p q r p q r", "own repeat"),
        (None, "a b c k l m", "no id"),
        (5, "k l m", "after no id"),
        (6, None, "null"),
        (7, "", "empty"),
        (8, long_text, "long"),
        (9, "tail 199997 199998 199999", "end of long"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, block string")
    docs_df = docs_df.withColumns(
        {"id": lit(None).cast("int"), "others": lit(1), "a.b": lit(2)}
    )
    result_df = remove_repeated_passages(docs_df, window_words=3)
    assert result_df.dtypes[:-1] == docs_df.dtypes

    expected_changes = {
        "two runs": ("x\ny z  A b c", [(2, 5), (9, 12)]),
        "all": ("", [(0, 3)]),
        "end of long": ("tail", [(1, 4)]),
    }
    actual = [
        (row.block, row.text, list(map(tuple, row.passages.removed)))
        for row in result_df.collect()
    ]
    assert_same_rows(
        actual,
        [(case, *expected_changes.get(case, (text, []))) for _, text, case in rows[1:]],
    )


def test_input_shorter_than_window_is_unchanged(spark):
    for rows in ([], [(1, "too short"), (2, None)]):
        docs_df = spark.createDataFrame(rows, "doc_id long, text string")
        assert_same_rows(remove_repeated_passages(docs_df).drop("passages"), rows)


def test_merged_sketch_flags_all_duplicates_with_few_false_positives():
    hashes = np.random.default_rng(0).permutation(200_000).astype(np.int32) * 7919
    block_hashes = [hashes[:120_000], hashes[100_000:]]
    sketches = pa.table({"block": [0, 1], "shard": [0, 0], "hashes": block_hashes})
    first_mask, second_mask = map(
        np.array, passages._merge_sketches(sketches)["repeated"].to_pylist()
    )
    assert first_mask[100_000:].all() and second_mask[:20_000].all()
    assert first_mask[:100_000].mean() < 0.03
