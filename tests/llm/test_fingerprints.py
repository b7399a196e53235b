"""Test document fingerprints against a byte-by-byte rolling hash reference implementation."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from intakeboard.llm.fingerprints import (
    GEAR_TABLE,
    ChunkSizes,
    fingerprint_to_hex,
    containment,
    fingerprint,
    fingerprint_documents,
)
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
)


def reference_chunks(text, sizes):
    data = (text or "").encode()
    chunks = []
    start = 0
    rolling_hash = 0
    gear_table = GEAR_TABLE.tolist()
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**32
        size = end - start
        threshold = (
            2**32 // sizes.normal // 4
            if size <= sizes.normal
            else 2**32 // sizes.normal * 4
        )
        if (
            (size >= sizes.least and rolling_hash < threshold)
            or size == sizes.most
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


def named(chunk):
    return f"{xxh3_64_intdigest(chunk) >> 12:013x}{len(chunk):03x}"


@pytest.mark.parametrize("sizes", [ChunkSizes(), ChunkSizes(1, 8, 9)])
def test_edge_cases_match_reference(spark, sizes):
    rows = [*make_edge_case_rows(), (80, "z" * 1000)]
    fingerprints = (
        fingerprint_documents(create_documents_df(spark, rows), sizes)
        .select("doc_id", fingerprint_to_hex("fingerprint"))
        .collect()
    )
    actual = [
        (doc_id, sorted(hex_str[i : i + 16] for i in range(0, len(hex_str), 16)))
        for doc_id, hex_str in fingerprints
    ]
    expected = [
        (doc_id, sorted({*map(named, reference_chunks(text, sizes))}))
        for doc_id, text in drop_null_ids(rows)
    ]
    assert sorted(actual) == sorted(expected)


def test_normalized_chunking_stays_near_target_size(spark):
    (row,) = fingerprint_documents(
        create_documents_df(spark, [(1, generate_text(20_000, 1))])
    ).collect()
    sizes = np.array(row.fingerprint) & 0xFFF
    assert 48 < sizes.mean() < 64 and sizes.std() < sizes.mean() / 3


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_text(1000, 1)
    other_text = generate_text(1000, 2)
    pairs = [
        (text, text),
        (text, f"x{text}"),
        (text, f"{other_text} {text}"),
        (f"{other_text} {text}", text),
        (text, other_text),
    ]
    pairs += [("", None), (None, text), (text, "")]
    pairs_df = spark.createDataFrame(pairs, "part string, whole string")
    fingerprints_df = pairs_df.select(
        *(fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    scores = [
        row[0] for row in fingerprints_df.select(containment("part", "whole")).collect()
    ]
    assert scores == pytest.approx([1, 1, 1, 0.5, 0, 1, 0, 0], abs=0.05)
    part_chunks, whole_chunks = (
        set(reference_chunks(text, ChunkSizes())) for text in pairs[3]
    )
    assert scores[3] == sum(map(len, part_chunks & whole_chunks)) / sum(
        map(len, part_chunks)
    )


def test_empty_table_and_invalid_chunk_sizes(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="must rise"):
        ChunkSizes(most=5000)
