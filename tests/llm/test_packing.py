"""Tests that sequence packing places every token exactly once, in few sequences with no gaps."""

import itertools
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tablecraft.llm import queries
from tablecraft.llm.bpe import BytePairCodec
from tablecraft.llm.inputs import DOCUMENTS
from tablecraft.llm.packing import (
    SwapSearch,
    assemble,
    best_fit_decreasing,
    chunk_documents,
    pack,
)
from tests.support import assert_same_rows, collect_rows


def tokens_per_sequence(rows, capacity):
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def test_sample_documents_are_chunked_and_packed_near_lower_bound(
    spark, sample_dir, word_vocabulary
):
    expected = []
    for doc_id, text in collect_rows(
        DOCUMENTS.load(spark, sample_dir).select("doc_id", "text")
    ):
        ids = np.array([*word_vocabulary.ids(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    token_counts = tokens_per_sequence(rows, 2048)
    assert len(token_counts) <= math.ceil(sum(token_counts) / 2048) + 1


def test_swap_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert initial_bins == [[4, 4], [3, 3, 3], [3]]
    assert list(map(sorted, SwapSearch(initial_bins, 10).run())) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


def test_swap_search_preserves_chunks_and_reaches_local_optimum():
    lengths = random.Random(4).choices(range(300, 1100), k=300)
    initial_bins = best_fit_decreasing(lengths, 2048)
    bins = SwapSearch(initial_bins, 2048).run()
    assert sorted(itertools.chain(*bins)) == sorted(lengths)
    assert math.ceil(sum(lengths) / 2048) < len(bins) < len(initial_bins)
    for target_bin, source_bin in itertools.permutations(bins, 2):
        for n_outgoing, n_incoming in [(0, 1), (1, 1), (1, 2), (2, 1)]:
            for outgoing, incoming in itertools.product(
                itertools.combinations(target_bin, n_outgoing),
                itertools.combinations(source_bin, n_incoming),
            ):
                new_load = sum(target_bin) + sum(incoming) - sum(outgoing)
                assert not max(sum(target_bin), sum(source_bin)) < new_load <= 2048


def test_pools_have_disjoint_sequences_and_distribute_skewed_lengths(spark):
    length = when(col("id") % 3 == 0, 7).otherwise(col("id") % 20 + 1)
    chunks_df = spark.range(3000).select(
        length.alias("length"), lit("kept").alias("pool")
    )
    rows = pack(
        chunks_df.withColumn("offset", lit("replaced")), 20, pool_pieces=200
    ).collect()
    token_counts = tokens_per_sequence(rows, 20)
    assert len(rows) == 3000 and {row.pool for row in rows} == {"kept"}
    single_pool_bins = SwapSearch(
        best_fit_decreasing([row.length for row in rows], 20), 20
    ).run()
    assert len(token_counts) < 1.02 * len(single_pool_bins)


def test_edge_case_rows_round_trip_through_packing(spark, word_vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "a b c"),
        (4, "very long " * 20_000),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "length", lit(0)
    )
    codec = BytePairCodec(spark, word_vocabulary.path)
    packed_df = pack(chunk_documents(docs_df, codec, capacity=4), capacity=4)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble(packed_df).collect()
    }

    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in packed_df.orderBy("start").collect():
        actual[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*word_vocabulary.ids(text), 0]
    assert actual == expected
    assert assemble(pack(chunk_documents(docs_df.limit(0), codec))).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(spark.createDataFrame([(length,), (5,)], "length int"), capacity=10)
