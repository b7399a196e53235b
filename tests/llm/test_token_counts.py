"""Tests that chunked token counts match the counts from encoding each full text."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from intakeboard.llm import queries, token_counts
from intakeboard.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def expected_rows(rows, encode):
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in drop_null_ids(rows)
    ]


def test_snapshot_counts_match_reference_tokenizer(spark, snapshot, library_ids):
    expected = [
        (*row, row[-1] > 2048)
        for row in expected_rows(read_stored_rows(snapshot), library_ids)
    ]
    assert_same_rows(queries.token_counts(spark, snapshot).collect(), expected)


def test_edge_case_counts_match_reference_tokenizer(spark, library_ids):
    rows = [
        *make_edge_case_rows(),
        (80, "é" * 9000),
        (81, " " * 40_000),
        (82, "a " * 8192 + "b"),
    ]
    assert_same_rows(
        count_tokens(create_documents_df(spark, rows)).collect(),
        expected_rows(rows, library_ids),
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_boundaries_in_edge_case_text_do_not_change_counts(
    spark, vocabularies, name
):
    rng = random.Random(1)
    fragments = [
        *EDGE_CASE_TEXTS[1:],
        " ",
        "   ",
        "'",
        "s",
        "re",
        "!",
        "7",
        "\u0301" * 30,
        "ab" * 40,
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(80))))
        for doc_id in range(400)
    ]
    tokenizer = Tokenizer.from_file(str(vocabularies / name))
    counts_df = count_tokens(
        create_documents_df(spark, rows),
        str(vocabularies / name),
        chunk_chars=64,
        overlap_chars=32,
    )
    assert_same_rows(
        counts_df.collect(),
        expected_rows(
            rows, lambda text: tokenizer.encode(text, add_special_tokens=False)
        ),
    )


def test_retries_only_unaligned_documents_with_larger_overlap(
    spark, library_ids, monkeypatch
):
    attempts = []
    original_encoded_chunks = token_counts._encoded_chunks

    def spy_encoded_chunks(texts, encoder, size, overlap):
        attempts.append((overlap, sorted(row.doc_id for row in texts.collect())))
        return original_encoded_chunks(texts, encoder, size, overlap)

    monkeypatch.setattr(token_counts, "_encoded_chunks", spy_encoded_chunks)
    rows = [(1, generate_text(2000, 1)), (2, f"{'lo' * 60} " * 100)]
    counts_df = count_tokens(
        create_documents_df(spark, rows), chunk_chars=500, overlap_chars=50
    )
    assert_same_rows(counts_df.collect(), expected_rows(rows, library_ids))
    assert attempts == [(50, [1, 2]), (200, [2])]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, [])).collect() == []
