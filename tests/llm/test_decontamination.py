"""Tests for benchmark decontamination. All questions are synthetic."""

from __future__ import annotations

import re

import pytest

from intakeboard.llm import decontamination, queries
from intakeboard.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} with {3}, and then {4} runs {5} {6} without {7}. "
    "How many {8} has {9} covered when {10} has gone {11} {12}?"
)


def make_question(name_a, name_b, walk_distance, run_distance, unit):
    return QUESTION_TEMPLATE.format(
        name_a,
        walk_distance,
        unit,
        name_b,
        name_a,
        run_distance,
        unit,
        name_b,
        unit,
        name_a,
        name_b,
        walk_distance,
        unit,
    )


QUESTION = make_question("Mira", "Tobin", 12, 5, "miles")
ARITHMETIC_QUESTION = "Compute 12 + 34 + 56 + 78 + 90 + 11 + 22 + 33."


def create_benchmark_df(spark, items):
    return (
        create_documents_df(spark, items)
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


@pytest.fixture
def benchmark(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, generate_text(40, 1)),
        (3, ARITHMETIC_QUESTION),
        (4, "too short"),
        (5, None),
    ]
    items += [(6, generate_text(40, 1)), (None, generate_text(9, 2))]
    return create_benchmark_df(spark, items)


def test_snapshot_matches_brute_force_13_gram_search(spark, snapshot):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_stored_rows(snapshot, "benchmark", ("text",))
        )
    )
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in read_stored_rows(snapshot)
    }
    assert sum(expected.values()) > 10
    assert {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, snapshot).collect()
    } == expected


def test_detects_only_copies_and_consistent_substitutions(spark, benchmark):
    variant = make_question("Ode", "Pia", "1,250.5", "seven", "km")
    passage_words = generate_text(40, 1).split()
    texts = {
        1: f"{generate_text(50, 3)} {QUESTION} {generate_text(50, 4)}",
        2: QUESTION.upper().replace(" ", "!!\n"),
        3: f"{generate_text(60_000, 5)} {variant}",
        4: f"{variant} {make_question('Pia', 'Ode', 3, 4, 'feet')}",
        5: QUESTION_TEMPLATE.format(
            "Ann",
            1,
            "km",
            "Bo",
            "Cy",
            2,
            "feet",
            "Di",
            "yards",
            "Ed",
            "Flo",
            3,
            "miles",
        ),
        6: " ".join(passage_words[5:18]),
        7: " ".join(passage_words[5:17]),
        8: ARITHMETIC_QUESTION,
        9: "Compute 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8.",
        10: f"too short {generate_text(9, 2)}",
    }
    leaks = find_leaks(create_documents_df(spark, texts.items()), benchmark).collect()
    assert sorted(map(tuple, leaks)) == [
        (1, 1, 26, 1.0, 0),
        (2, 1, 26, 1.0, 0),
        (3, 1, 26, 1.0, 5),
        (4, 1, 26, 1.0, 5),
        (6, 2, 13, 13 / 40, 0),
        (6, 6, 13, 13 / 40, 0),
        (8, 3, 9, 1.0, 0),
    ]


def test_common_phrase_counts_toward_leak_without_join_explosion(spark, monkeypatch):
    match_counts = []
    original_matches = decontamination._matches

    def spy_matches(*args):
        match_counts.append(original_matches(*args).count())
        return original_matches(*args)

    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    prefix = "which of the following statements is most likely to be true of"
    suffixes = [
        f"{generate_text(4, item_id).replace(' ', '')} {generate_text(20, item_id)}"
        for item_id in range(300)
    ]
    items = [
        *((item_id, f"{prefix} {suffix}") for item_id, suffix in enumerate(suffixes)),
        (300, f"{prefix} tides"),
    ]
    texts = {
        doc_id: f"{prefix} nothing {generate_text(30, 1000 + doc_id)}"
        for doc_id in range(300)
    }
    texts |= {
        300: f"{prefix} {suffixes[7].split()[0]}",
        301: f"{suffixes[9]} and {prefix}",
    }

    leaks = find_leaks(
        create_documents_df(spark, texts.items()), create_benchmark_df(spark, items * 2)
    ).collect()
    near_complete_matches = [(doc_id, 300, 12) for doc_id in texts]
    assert sorted(leak[:3] for leak in leaks) == sorted(
        [*near_complete_matches, (300, 7, 13), (301, 9, 33)]
    )
    assert match_counts[0] < 20 * len(texts)


def test_item_shorter_than_ngram_requires_full_exact_match(spark):
    items = [
        (1, "What is the capital of Veloria?"),
        (2, "Who first mapped those islands?"),
        (3, "Why is that so?"),
    ]
    texts = {
        1: f"{generate_text(50, 1)} what is the capital of VELORIA {generate_text(50, 2)}",
        2: "What is the capital of Ostrava?",
        3: f"What is the capital of {generate_text(20, 3)} why is that so",
        4: "Who first mapped",
        5: "those islands?",
        6: "Who first mapped those islands?",
    }
    leaks_df = find_leaks(
        create_documents_df(spark, texts.items()).sort("doc_id").coalesce(1),
        create_benchmark_df(spark, items),
    )
    assert sorted(map(tuple, leaks_df.collect())) == [
        (1, 1, 6, 1.0, 0),
        (6, 2, 5, 1.0, 0),
    ]


def test_edge_case_rows_are_flagged_once_and_dropped_by_id(spark, benchmark):
    rows = [
        *make_edge_case_rows(),
        (100, generate_text(40, 1)),
        (100, generate_text(40, 1)),
    ]
    docs_df = create_documents_df(spark, rows)
    flags = flag_contaminated(docs_df, benchmark).collect()
    clean_ids = sorted(doc_id for doc_id, _ in drop_null_ids(rows) if doc_id != 100)
    expected = [
        (100, True, 2, 2, 40, 1.0, 0),
        *((doc_id, False, 0, None, 0, 0.0, 0) for doc_id in set(clean_ids)),
    ]
    assert sorted(map(tuple, flags)) == sorted(expected)
    clean_df = drop_contaminated(docs_df, benchmark)
    assert (
        clean_df.columns == docs_df.columns
        and sorted(row.doc_id for row in clean_df.collect()) == clean_ids
    )


def test_empty_tables(spark, benchmark):
    assert flag_contaminated(create_documents_df(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, QUESTION), (2, None)]), benchmark.limit(0)
        ).count()
        == 2
    )
