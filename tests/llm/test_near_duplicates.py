"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import duckdb
import numpy as np
import pytest

from intakeboard.llm import near_duplicates, queries
from intakeboard.llm.near_duplicates import (
    EMPTY_BIN,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_sketches,
)
from tests.comparing import SQL, assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
)


def brute_force_near_duplicates(rows):
    shingles_by_doc = {}
    for doc_id, text in drop_null_ids(rows):
        words = (text or "").encode().lower().split()
        shingles_by_doc[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    groups = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        shingles_by_doc.items(), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 75 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles_by_doc[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_snapshot_matches_sql(spark, snapshot):
    connection = duckdb.connect()
    connection.read_parquet(f"{snapshot}/documents.parquet").create_view("documents")
    assert_matches_sql(
        queries.near_duplicates(spark, snapshot), connection, SQL["near_duplicates"]
    )


def test_edge_cases_threshold_boundary_and_transitive_matches(spark):
    words = [f"w{i}" for i in range(400)]
    at_threshold = [(100, " ".join(words[:104])), (101, " ".join(words[:79]).upper())]
    below_threshold = [(102, " ".join(words[200:304])), (103, " ".join(words[200:278]))]
    chain_words = generate_text(300, 1).split()
    chain_rows = [
        (230 - step, "\n".join(chain_words[10 * step : 10 * step + 100]))
        for step in range(20)
    ]
    rows = [
        *make_edge_case_rows(),
        (51, replace_random_words(generate_text(60_000, 50), 500, 1)),
        *at_threshold,
        *below_threshold,
        *chain_rows,
    ]
    groups = find_near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert_same_rows(groups, brute_force_near_duplicates(rows))
    components = {row.doc_id: row.component_id for row in groups}
    assert [components[doc_id] for doc_id in (1, 2, 4, 51, 101, 103, 230)] == [
        1,
        2,
        3,
        50,
        100,
        103,
        211,
    ]


def test_finds_matches_when_candidates_are_split_across_blocks(spark):
    original = generate_text(150, 2)
    variants = [replace_random_words(original, 2 + i % 6, i) for i in range(90)]
    rows = list(
        enumerate(
            [
                *variants,
                *(
                    replace_random_words(text, 3, 1000 + i)
                    for i, text in enumerate(variants)
                ),
            ]
        )
    )
    expected = brute_force_near_duplicates(rows)
    assert 20 < sum(row[-1] for row in expected) < 90
    small_block_config = SimilarityConfig(block_docs=8, block_links=50)
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), small_block_config
        ).collect(),
        expected,
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the row count of every tile passed to `_roots` for comparison."""
    tile_sizes = []
    original_roots = near_duplicates._roots

    def spy_roots(tiles_df, *args):
        tile_sizes.extend(
            row["count"]
            for row in tiles_df.groupBy("hub", "row", "column").count().collect()
        )
        return original_roots(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_roots", spy_roots)
    return tile_sizes


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, seats):
    texts = [
        f"{generate_text(160, 0)} {generate_text(40, seed)}" for seed in range(1, 601)
    ]
    rows = list(
        enumerate([*texts, *(replace_random_words(text, 2, 1) for text in texts[::30])])
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(block_docs=10)
    )
    assert_same_rows(groups_df.collect(), brute_force_near_duplicates(rows))
    assert sum(seats) < 12 * len(rows)


def test_large_duplicate_group_scales_linearly(spark, seats):
    original = generate_text(400, 3)
    rows = list(
        enumerate(
            [
                *[original] * 1000,
                *(replace_random_words(original, 1, seed) for seed in range(1000)),
            ]
        )
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(block_docs=20)
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(seats) < 3000 and max(seats) < 50


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs_df = create_documents_df(
        spark, [(3, "a b"), (1, "A  b"), (1, "A  b"), (2, None), (4, None), (None, "c")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 4]


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    num_pairs, num_bins = 200, 128
    full_sets = (
        np.random.default_rng(0).integers(0, 2**63, (num_pairs, size)).astype(np.uint64)
    )
    full_sketches, subset_sketches = (
        similarity_sketches(
            sets.ravel(),
            np.repeat(np.arange(num_pairs), sets.shape[1]),
            num_pairs,
            num_bins,
        )
        for sets in (full_sets, full_sets[:, size // 4 :])
    )
    assert EMPTY_BIN not in full_sketches and EMPTY_BIN not in subset_sketches
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.15 * (0.75 * 0.25 / num_bins) ** 0.5
