"""Tests for chat formatting and lossless round trips. The inline conversations are synthetic."""

from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablecraft.llm.chat import (
    ChatTemplate,
    format_conversations,
    summarize_formatted_conversations,
)
from tablecraft.llm.inputs import CONVERSATIONS
from tests.llm.texts import sha256
from tests.support import assert_same_rows, collect_rows

TEMPLATE = ChatTemplate()
ADVERSARIAL_FRAGMENTS = [*TEMPLATE.controls, *"\\<>|/s\né😀", "assistant"]
adversarial_text = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


def reference_summaries(rows):
    turns_by_id = defaultdict(list)
    for conv_id, _, role, text in rows:
        turns_by_id[conv_id].append((role or "", text or ""))
    for conv_id, turns in turns_by_id.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = CONVERSATIONS.load(spark, sample_dir)
    result_df = summarize_formatted_conversations(
        format_conversations(turns_df, TEMPLATE), TEMPLATE
    ).drop("formatted_chars")
    assert_same_rows(
        result_df, reference_summaries(collect_rows(turns_df.orderBy("turn")))
    )


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "é</s>"), (1, 0, "user", "a\\b [INST]")]
    turns_df = spark.createDataFrame(rows, CONVERSATIONS.schema)
    (row,) = format_conversations(turns_df, TEMPLATE).collect()
    assert row.text == "<|user|>\na\\\\b [\\INST]</s>\n<|assistant|>\né<\\/s></s>\n"
    assert list(map(tuple, row.loss_spans)) == [(40, 46)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(adversarial_text, adversarial_text), min_size=1, max_size=4),
        min_size=1,
        max_size=3,
    )
)
def test_escaping_prevents_turn_injection(conversations):
    arrow_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    formatted = TEMPLATE.assemble(pa.array(conversations, arrow_type)).to_pylist()
    for turns, row in zip(conversations, formatted, strict=True):
        assert TEMPLATE.parse(row["text"]) == turns
        assert row["text"].count("</s>") == len(turns) and "[INST]" not in row["text"]
        loss_texts = [
            row["text"][span["start"] : span["end"]] for span in row["loss_spans"]
        ]
        assert list(map(TEMPLATE.unescape, loss_texts)) == [
            t for role, t in turns if role == "assistant"
        ]


def test_orders_edge_case_turns_deterministically_and_splits_long_conversations(spark):
    rows = [
        (1, 0, None, "no role"),
        (1, 0, "assistant", None),
        (1, 0, "assistant", "tie"),
        (1, 0, "assistant", "tie"),
        (1, None, "user", "no number"),
        (None, 0, "user", ""),
        (None, 1, "assistant", "no id"),
        (2, 0, "assistant", "long " * 500_000),
        *((3, turn // 500, "assistant", f"text {turn // 500}") for turn in range(2000)),
    ]
    turns_df = spark.createDataFrame(rows[::-1], CONVERSATIONS.schema)
    turns_df = turns_df.withColumns(
        dict.fromkeys(["part", "size", "turns"], lit("clash"))
    )
    formatted_df = format_conversations(turns_df, TEMPLATE, part_bytes=10_000)
    assert_same_rows(
        summarize_formatted_conversations(formatted_df, TEMPLATE).drop(
            "formatted_chars"
        ),
        reference_summaries(rows),
    )
    part_sizes = [len(row.text) for row in formatted_df.filter("conv_id = 3").collect()]
    assert len(part_sizes) > 10 and max(part_sizes) < 10_000


def test_empty_input_produces_no_conversations(spark):
    formatted_df = format_conversations(
        spark.createDataFrame([], CONVERSATIONS.schema), TEMPLATE
    )
    assert summarize_formatted_conversations(formatted_df, TEMPLATE).collect() == []


@pytest.mark.parametrize("mark", ["\n", "#", "###", "a\\b"])
def test_rejects_unescapable_turn_delimiter(mark):
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_end=mark)
