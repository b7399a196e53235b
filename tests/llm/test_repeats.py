"""Test suffix arrays against naive sorting, and substring deduplication against a brute-force sliding window."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from intakeboard.llm import queries, repeats
from intakeboard.llm.repeats import SubstringDedupConfig, remove_duplicate_substrings
from intakeboard.llm.suffixes import permuted_lcp_array, suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def brute_force_repeats(rows, min_bytes=100):
    first_seen, results = {}, []
    for doc_id, data in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in drop_null_ids(rows)
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if first_seen.setdefault(
                data[start : start + min_bytes], (doc_id, start)
            ) < (doc_id, start):
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        retained = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                retained,
            )
        )
    return results


def collect_repeat_removals(spark, rows, rule=SubstringDedupConfig()):
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows), rule
    ).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"ab", b"aab", b"ba" * 9]), max_size=40
    ),
    st.integers(1, 3),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, num_repeats):
    text = b"".join(parts) * num_repeats
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffix_order])
    ]
    assert permuted_lcp_array(data, suffix_order)[suffix_order].tolist() == expected_lcp


def test_snapshot_matches_brute_force(spark, snapshots):
    source = str(snapshots / "sf0.001")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_repeats(
            read_stored_rows(source)
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, source).collect(), expected)


def test_edge_cases_length_threshold_overlaps_and_document_boundaries(spark):
    passage = generate_text(60, 1)
    other_passage = generate_text(60, 2)
    rows = [
        *make_edge_case_rows(),
        (51, replace_random_words(generate_text(60_000, 50), 300, 1)),
        (100, f"1{passage[:100]}1{other_passage[:99]}1"),
        (101, f"2{passage[:100]}2{other_passage[:99]}2"),
        (102, passage[150:210]),
        (103, passage[210:270]),
        (104, passage[150:270]),
        (105, "z" * 9000),
        (106, "ab" * 51),
        (107, "y" * 100),
        (108, f"{other_passage[100:250]}é"),
        (109, f"{other_passage[100:250]}è"),
    ]
    result = collect_repeat_removals(spark, rows)
    assert result == brute_force_repeats(rows)
    retained = {row[0]: row[-1] for row in result}
    assert (
        len(retained[101]),
        len(retained[104]),
        retained[105],
        retained[106],
        retained[109],
    ) == (102, 120, b"z", b"ab", b"\xa8")


@pytest.mark.parametrize(
    "rule", [SubstringDedupConfig(14, 8, 400), SubstringDedupConfig(13, 13, 5000)]
)
def test_highly_repetitive_texts_match_brute_force(spark, rule):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in rng.sample(range(999), 150)
    ]
    assert collect_repeat_removals(spark, rows, rule) == brute_force_repeats(
        rows, rule.min_bytes
    )


def test_common_phrase_and_duplicate_documents_do_not_skew_shards(spark, monkeypatch):
    phrase = generate_text(30, 1)[:92]
    duplicate_text = generate_text(80, 2)
    shard_sizes = []
    original_map_groups = repeats.map_groups

    def spy_map_groups(df, keys, *args):
        shard_sizes_df = (
            df.selectExpr("shard", "length(text) AS size").groupBy(keys).sum("size")
        )
        shard_sizes.extend(size for _, size in shard_sizes_df.collect())
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(repeats, "map_groups", spy_map_groups)
    texts = [
        f"{generate_text(20, seed)} {phrase} {generate_text(20, -seed - 5000)}"
        for seed in range(10, 1010)
    ]
    rows = list(enumerate([*texts, *[duplicate_text] * 1000]))
    assert collect_repeat_removals(
        spark, rows, SubstringDedupConfig(shard_bytes=8000)
    ) == brute_force_repeats(rows)
    assert 0 < max(shard_sizes) < 24_000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_table_and_null_or_short_texts(spark, rows):
    assert collect_repeat_removals(spark, rows) == brute_force_repeats(rows)
