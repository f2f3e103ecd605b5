"""Tests for sequence packing: the configuration LP, solution rounding and the assignment of pieces to sequences."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from gableflow.llm.configuration_lp import (
    best_fit_decreasing,
    knapsack_table,
    round_solution,
    solve,
)
from gableflow.llm.packing import assemble_sequences, pack_documents, pack_pieces
from gableflow.llm.queries import WORD_TOKENIZER_FILE
from gableflow.llm.tokenizing import resolve_tokenizer_path
from tests.llm.helpers import EDGE_CASE_ROWS


def assert_gapless(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.floats(0.01, 9) | st.just(-math.inf), min_size=1, max_size=30))
def test_knapsack_table_matches_reference_recurrence(prices):
    prices, dp = [-math.inf, *prices], [0.0]
    for capacity in range(1, len(prices)):
        dp.append(
            max(
                dp[-1],
                *(
                    prices[length] + dp[capacity - length]
                    for length in range(1, capacity + 1)
                ),
            )
        )
    assert knapsack_table(np.array(prices)) == pytest.approx(dp)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 9) | st.integers(0, 10**11), min_size=1, max_size=20))
def test_fractional_and_rounded_solutions_preserve_piece_counts(counts):
    counts = np.array([0, *counts])
    fractional = solve(counts)
    for solution, tolerance in (
        (fractional, 1e-9),
        (round_solution(fractional, counts), 0),
    ):
        packed_counts = np.zeros(len(counts))
        for configuration, multiplicity in solution.items():
            assert 0 < sum(configuration) < len(counts) and multiplicity > 0
            np.add.at(packed_counts, list(configuration), multiplicity)
        assert packed_counts == pytest.approx(counts, rel=tolerance)


def test_lp_is_near_optimal_on_best_fit_decreasing_worst_case():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert best_fit_decreasing(Counter(), counts.tolist()).total() == 11_000
    assert 9000 <= round_solution(solve(counts), counts).total() <= 9010


def test_packs_skewed_piece_lengths_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr("gableflow.llm.packing._BLOCK_BITS", 6)
    length = (
        when(col("id") % 2 == 0, 10).otherwise(1 + col("id") * 31 % 61).alias("length")
    )
    pieces_df = spark.range(0, 3000, numPartitions=5).select(
        "id", length, lit(0).alias("row"), lit(0).alias("offset")
    )
    rows = pack_pieces(pieces_df, 64).collect()
    assert sorted(row.id for row in rows) == list(range(3000))
    # The exact LP optimum for these lengths is 981.5 sequences.
    assert assert_gapless(rows, 64) in (982, 983)
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(pieces_df, 32)


def test_splits_only_oversized_documents_and_preserves_all_tokens(odd_docs):
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, start // 512, start, ids[start : start + 512])
            for start in range(0, len(ids), 512)
        )
    packed_df = pack_documents(odd_docs, path, capacity=512)
    rows = packed_df.collect()
    assert (
        Counter((row.doc_id, row.piece, row.start, tuple(row.ids)) for row in rows)
        == expected
    )
    assert (
        assert_gapless(rows, 512)
        <= math.ceil(sum(row.length for row in rows) / 512) + 1
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in rows
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        pack_documents(no_docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE)).collect()
        == []
    )
