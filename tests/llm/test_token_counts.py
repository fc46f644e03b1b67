"""Test incremental token counts against a full re-encoding of the edited text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablecraft.llm.bpe import BytePairCodec
from tablecraft.llm.token_counts import BatchCounter, SegmentTree, TokenCounter
from tablecraft.scratch import write_scratch_table
from tests.llm.texts import tricky_texts

EDITS_TYPE = "array<struct<start: long, length: long, text: string>>"
edit_lists = st.lists(
    st.tuples(st.integers(0, 90), st.integers(0, 20), tricky_texts), max_size=6
)


@settings(max_examples=200, deadline=None)
@given(
    cases=st.lists(st.tuples(tricky_texts, edit_lists), min_size=1, max_size=3),
    leaf=st.integers(1, 3),
)
def test_incremental_count_matches_full_encoding(vocabulary, cases, leaf):
    counter = BatchCounter(vocabulary.encoder, leaf)
    initial_counts = counter.count(pa.array([text for text, _ in cases]))
    edit_type = pa.struct(
        [("start", pa.int64()), ("length", pa.int64()), ("text", pa.string())]
    )
    edits_array = pa.array([edits for _, edits in cases], pa.list_(edit_type))
    edited = counter.edit(
        pa.StructArray.from_arrays([initial_counts, edits_array], ["counted", "edits"])
    )

    for (text, edits), actual in zip(cases, edited.to_pylist(), strict=True):
        for start, length, replacement in edits:
            text = text[:start] + replacement + text[start + length :]
        assert (actual["text"], actual["n_tokens"]) == (text, len(vocabulary.ids(text)))


def test_segment_tree_finds_leaves_and_updates_sums():
    tree = SegmentTree.over(np.array([[3, 1], [4, 2], [5, 3]]))
    assert [tree.find(pos) for pos in (-1, 2, 3, 11, 12)] == [
        (0, 0),
        (0, 0),
        (1, 3),
        (2, 7),
        (2, 7),
    ]
    tree.replace(0, 2, np.array([[2, 9]]))
    assert (tree.sums[1].tolist(), tree.find(2)) == ([7, 12], (2, 2))
    tree.replace(2, 3, np.ones((5, 2), int))
    assert (tree.sums[1].tolist(), tree.find(6)) == ([7, 14], (5, 6))


def test_persisted_count_updates_without_full_reencoding(spark, byte_vocabulary):
    counter = TokenCounter(BytePairCodec(spark, byte_vocabulary.path))
    text = " ".join(f"wörd{i}" for i in range(100_000))
    docs = spark.createDataFrame(
        [(text, [(500_000, 3, "new words")])], f"text string, edits {EDITS_TYPE}"
    )
    persisted = write_scratch_table(
        docs.select(counter.count("text").alias("counted"), "edits"), "counts"
    )
    actual = persisted.select(counter.edit("counted", "edits")).first()[0]
    assert actual.text == text[:500_000] + "new words" + text[500_003:]
    assert actual.n_tokens == len(byte_vocabulary.ids(actual.text))
    assert actual.encoded_chars < 200


def test_edit_handles_null_empty_and_out_of_range_inputs(spark, byte_vocabulary):
    counter = TokenCounter(BytePairCodec(spark, byte_vocabulary.path))
    cases = [
        (None, [(5, 5, "from nothing")], "from nothing"),
        ("", None, ""),
        ("as it is", [None, (None, 2, "x")], "as it is"),
        ("as it is", [None, (None, 2, "x")], "as it is"),
        ("all gone", [(-4, 99, None)], ""),
        ("one two", [(3, None, "s"), (3, -2, "'"), (99, 1, "!")], "one's two!"),
    ]
    docs = spark.createDataFrame(
        cases, f"text string, edits {EDITS_TYPE}, counted string"
    )
    result = docs.withColumn("after", counter.edit(counter.count("text"), "edits"))
    assert result.count() == len(cases)
    for row in result.collect():
        assert (row.after.text, row.after.n_tokens) == (
            row.counted,
            len(byte_vocabulary.ids(row.counted)),
        )

    null_state = lit(None).cast(result.schema["after"].dataType)
    assert (
        docs.select(counter.edit(null_state, "edits")).first()[0].text == "from nothing"
    )
    assert docs.limit(0).select(counter.count("text")).collect() == []
