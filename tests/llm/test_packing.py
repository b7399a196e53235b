"""Test that sequence packing places every token exactly once, with no gaps and little padding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from intakeboard.llm import queries
from intakeboard.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    shortest_pack_first,
)
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    read_stored_rows,
)


def validate_sequence_lengths(pieces, capacity):
    """Assert that every sequence is contiguous and within `capacity`, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_plan_matches_worst_fit_decreasing(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 24:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    packs = [
        pattern
        for pattern, count in shortest_pack_first(Counter(lengths), 24)
        for _ in range(count)
    ]
    assert sorted(
        sum(length * repeats for length, repeats in pattern) for pattern in packs
    ) == sorted(pack_lengths)
    assert sum((Counter(dict(pattern)) for pattern in packs), Counter()) == Counter(
        lengths
    )


def test_packs_all_snapshot_tokens_with_high_utilization(spark, snapshot, library_ids):
    pieces = queries.packing_layout(spark, snapshot).collect()
    assert np.mean(validate_sequence_lengths(pieces, 4096)) > 0.99 * 4096
    token_ids = {
        doc_id: np.array([*library_ids(text), 2], "<u4")
        for doc_id, text in read_stored_rows(snapshot)
    }
    packed_counts = dict.fromkeys(token_ids, 0)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, library_ids):
    rows = [*make_edge_case_rows(), (80, "a " * 95), (81, "a " * 96)]
    capacity = 96
    packed_df = pack_pieces(
        split_into_pieces(create_documents_df(spark, rows), capacity), capacity
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, capacity, 7).collect()
    }
    validate_sequence_lengths(pieces, capacity)
    token_ids = {
        sequence_id: np.frombuffer(sequence.ids, "<u4").tolist()
        for sequence_id, sequence in sequences.items()
    }
    actual = [
        (
            piece.doc_id,
            piece.start,
            token_ids[piece.sequence_id][piece.offset :][: piece.length],
        )
        for piece in pieces
    ]
    encoded_docs = [
        (doc_id, [*library_ids(text), 2]) for doc_id, text in drop_null_ids(rows)
    ]
    assert sorted(actual) == sorted(
        (doc_id, start, tokens[start : start + capacity])
        for doc_id, tokens in encoded_docs
        for start in range(0, len(tokens), capacity)
    )
    for sequence_id, sequence in sequences.items():
        padding = (
            capacity - sequence.n_tokens if sequence.n_tokens.bit_count() > 1 else 0
        )
        assert token_ids[sequence_id][sequence.n_tokens :] == [7] * padding


def test_pads_sequences_unless_length_is_power_of_two(spark):
    packed_df = pack_pieces(
        split_into_pieces(
            create_documents_df(spark, [(1, "a " * 7), (2, "a " * 8)]), 12
        ),
        12,
    )
    assert sorted(
        (row.n_tokens, len(row.ids) // 4)
        for row in assemble_sequences(packed_df, 12).collect()
    ) == [(8, 8), (9, 12)]


def test_layout_with_skewed_lengths_is_independent_of_partitioning(spark):
    length_col = (
        when(col("id") % 3 == 0, 7).otherwise(col("id") % 50 + 1).alias("length")
    )
    extra_cols = [
        lit(0).alias(name)
        for name in ("start", "rank", "lane", "piece", "offset", "dotted.name")
    ]
    pieces_df = spark.range(9000).select(
        col("id").alias("doc_id"), length_col, *extra_cols
    )
    first, second = (
        sorted(pack_pieces(pieces_df.repartition(num_partitions), 64).collect())
        for num_partitions in (1, 5)
    )
    assert first == second and len(first) == 9000
    validate_sequence_lengths(first, 64)
    with pytest.raises(ValueError, match="between 1 and 40 tokens"):
        pack_pieces(pieces_df, 40)


def test_empty_table(spark):
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(create_documents_df(spark, [])))
        ).collect()
        == []
    )
