"""Test cross-entropy difference scoring against a reference implementation and held-out labels."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from intakeboard.llm import queries
from intakeboard.llm.corpus import read_table
from intakeboard.llm.cross_entropy import score_documents, train_models
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def split_words(text):
    return [word.decode().lower() for word in (text or "").encode().split()]


def reference_scores(target_texts, background_texts, rows, discount):
    word_counts = Counter(word for text in target_texts for word in split_words(text))
    vocabulary = {word for word in word_counts if word_counts[word] > 1}

    def extract_bigrams(text):
        words = [
            word if word in vocabulary else "<unknown>" for word in split_words(text)
        ]
        return list(pairwise(["<end>", *words, "<end>"])) if words else []

    corpus_counts = [
        Counter(bigram for text in texts for bigram in extract_bigrams(text))
        for texts in (target_texts, background_texts)
    ]
    min_corpus_size = min(bigram_counts.total() for bigram_counts in corpus_counts)

    def build_model(bigram_counts):
        scale = min_corpus_size / bigram_counts.total()
        context_counts = Counter()
        unigram_counts = Counter()
        backoff_mass = Counter()
        for (context, word), count in bigram_counts.items():
            context_counts[context] += scale * count
            unigram_counts[word] += scale * count
            backoff_mass[context] += min(scale * count, discount)

        def neg_log_prob(context, word):
            count = bigram_counts[context, word]
            unigram_prob = (unigram_counts[word] + 1) / (
                min_corpus_size + len(vocabulary) + 2
            )
            smoothed_count = (
                max(scale * count - discount, 0) + backoff_mass[context] * unigram_prob
            )
            return -math.log2(
                smoothed_count / context_counts[context]
                if context_counts[context]
                else unigram_prob
            )

        return neg_log_prob

    bigrams_by_doc = {}
    models = list(map(build_model, corpus_counts))
    for doc_id, text in drop_null_ids(rows):
        bigrams_by_doc.setdefault(doc_id, []).extend(extract_bigrams(text))
    for doc_id, bigrams in bigrams_by_doc.items():
        entropies = [
            np.mean([model(*bigram) for bigram in bigrams])
            for model in models
            if bigrams
        ]
        yield (
            (doc_id, len(bigrams), *entropies, entropies[0] - entropies[1])
            if bigrams
            else (doc_id, 0, None, None, None)
        )


@pytest.mark.parametrize("discount", [1.0, 0.6])
def test_edge_cases_match_reference_for_any_bigram_broadcast_limit(spark, discount):
    target_texts = [
        None,
        "",
        "Only here only HERE",
        *(generate_text(200, seed, "ka lo mi zu") for seed in range(20)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(target_texts[3:9], 100)]
    docs_df = create_documents_df(spark, rows)
    models = train_models(
        create_documents_df(spark, enumerate(target_texts)), docs_df, discount=discount
    )
    joined, mixed, broadcast = (
        sorted(score_documents(docs_df, models, limit).collect())
        for limit in (1, 3000, 10**9)
    )
    assert joined == mixed == broadcast
    expected = sorted(
        reference_scores(target_texts, [text for _, text in rows], rows, discount)
    )
    assert list(map(tuple, joined)) == [
        pytest.approx(row, abs=1e-5) for row in expected
    ]


def test_vocabulary_includes_words_seen_twice_in_large_target(spark):
    target_df = create_documents_df(
        spark, enumerate(["a b " * 50_000] * 25 + ["seldom", "Seldom", "once"])
    )
    docs_df = create_documents_df(spark, enumerate(["seldom", "once", "never"]))
    seen_twice, seen_once, unseen = sorted(
        score_documents(docs_df, train_models(target_df, target_df)).collect()
    )
    assert seen_twice.target_bits != unseen.target_bits
    assert seen_once.target_bits == unseen.target_bits


@pytest.mark.parametrize("frequent_words", [1, 300])
def test_edge_cases_match_reference_for_any_word_broadcast_limit(spark, frequent_words):
    target_texts = [
        "Only here only HERE",
        *(generate_text(200, seed, "ka lo mi zu") for seed in range(20)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(target_texts[:6], 100)]
    docs_df = create_documents_df(spark, rows)
    models = train_models(
        create_documents_df(spark, enumerate(target_texts)),
        docs_df,
        frequent_words=frequent_words,
    )
    scores = sorted(
        score_documents(docs_df, models, frequent_words=frequent_words).collect()
    )
    expected = sorted(
        reference_scores(target_texts, [text for _, text in rows], rows, 1.0)
    )
    assert list(map(tuple, scores)) == [
        pytest.approx(row, abs=1e-5) for row in expected
    ]


def test_scoring_background_matches_copy_without_rescanning(spark):
    target_texts = [
        "Only here only HERE",
        *(generate_text(200, seed, "ka lo mi zu") for seed in range(20)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(target_texts[:6], 100)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    copy_df = create_documents_df(spark, rows).select("doc_id", "text")
    background_df = copy_df.mapInArrow(count_rows_read, copy_df.schema)
    models = train_models(
        create_documents_df(spark, enumerate(target_texts)),
        background_df,
        frequent_words=300,
    )
    reused, recomputed = (
        sorted(score_documents(df, models, 3000, 300).collect())
        for df in (background_df, copy_df)
    )
    assert reused == recomputed
    assert rows_read.value == len(rows)


def test_accepts_background_without_ids_or_words(spark):
    blank_df = create_documents_df(spark, [(1, None), (2, ""), (3, " ")]).select("text")
    docs_df = create_documents_df(spark, [(1, "some words")])
    assert score_documents(docs_df, train_models(blank_df, blank_df)).collect() == [
        (1, 3, 1.0, 1.0, 0.0)
    ]


def test_held_out_high_quality_documents_score_below_low_quality(spark, snapshots):
    docs_df, labels_df = (
        read_table(spark, str(snapshots / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id"
    )
    scores = (
        score_documents(docs_df, train_models(target_df, docs_df))
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    high_quality, low_quality = (
        np.array([row.score for row in scores if row.quality == quality])
        for quality in (1, 0)
    )
    assert (high_quality[:, None] < low_quality).mean() > 0.9


def test_scores_every_snapshot_document(spark, snapshot):
    scores = queries.quality_scores(spark, snapshot).collect()
    expected = {
        doc_id: len(split_words(text)) + 1
        for doc_id, text in read_stored_rows(snapshot)
    }
    assert {row.doc_id: row.n_tokens for row in scores} == expected
    assert all(math.isfinite(row.score) for row in scores)


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [(1, "some words")])
    empty_models = train_models(empty_df, empty_df)
    assert score_documents(empty_df, empty_models).collect() == []
    assert score_documents(docs_df, empty_models).collect() == [(1, 3, 1.0, 1.0, 0.0)]
