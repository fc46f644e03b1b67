"""Tests for byte-pair encoding and decoding, with the tokenizers library as the reference."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import queries
from tablecraft.llm.bpe import BytePairCodec, MergeRules, PairIndex
from tablecraft.llm.inputs import DOCUMENTS
from tests.llm.texts import sha256, tricky_texts
from tests.support import assert_same_rows, executed_plan, collect_rows


def test_sample_data_matches_reference_and_round_trips(
    spark, sample_dir, byte_vocabulary
):
    expected = []
    for doc_id, text in collect_rows(
        DOCUMENTS.load(spark, sample_dir).select("doc_id", "text")
    ):
        ids = byte_vocabulary.ids(text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    result_df = queries.token_round_trip(spark, sample_dir)
    assert_same_rows(result_df, expected)
    assert "Exchange" not in executed_plan(result_df)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.none() | tricky_texts, max_size=5))
def test_token_ids_match_reference_for_arbitrary_text(vocabulary, texts):
    actual = vocabulary.encoder(pa.array(texts, pa.string()))
    assert actual.to_pylist() == list(map(vocabulary.ids, texts))


def test_merges_apply_by_rank_left_to_right_within_pre_tokens():
    a, b, aa, ab, aaaa = range(5)
    merges = MergeRules([(a, a, aa), (a, b, ab), (aa, aa, aaaa)])
    symbols = np.int32([a, a, a, a, a, b, a, b, a, a, b])
    merged = PairIndex(merges, symbols, np.array([0, 6, 7, 8, 11])).merge_all()
    assert merged.to_pylist() == [[aaaa, ab], [a], [b], [aa, b]]


def test_edge_case_rows_round_trip_with_conflicting_column_names(
    spark, byte_vocabulary
):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a <|endoftext|>b",
        "=" * 100_001,
        "long é\n" * 100_000,
    ]
    docs_df = spark.createDataFrame(
        [(text, 1) for text in texts], "text string, ids int"
    )
    codec = BytePairCodec(spark, byte_vocabulary.path)
    result_df = docs_df.select("ids", codec.encode("text").alias("found"))
    result_df = result_df.withColumn("text", codec.decode("found"))
    assert collect_rows(result_df) == [
        (1, byte_vocabulary.ids(text), text or "") for text in texts
    ]
    assert docs_df.limit(0).select(codec.encode("text")).collect() == []


def test_decoding_invalid_ids_matches_reference(spark, byte_vocabulary):
    truncated_utf8_ids = byte_vocabulary.ids("a😀")[:-1]
    id_lists = [truncated_utf8_ids, [64, 99_999, 50_256], [64, None, -1], [], None]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded_df = ids_df.select(BytePairCodec(spark, byte_vocabulary.path).decode("ids"))
    expected = byte_vocabulary.library.decode_batch(
        id_lists[:2], skip_special_tokens=False
    )
    assert [text for (text,) in decoded_df.collect()] == [*expected, "a", "", ""]


def test_rejects_position_dependent_tokenizer(spark, byte_vocabulary, tmp_path):
    config = json.loads(Path(byte_vocabulary.path).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        BytePairCodec(spark, str(tmp_path / "other.json"))
