"""Test language identification against a word-by-word reference implementation and held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from intakeboard.llm import languages, queries
from intakeboard.llm.languages import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

SYLLABLES = {"north": "ka lo mi ne su ta", "south": "bré ço dü ka zhe qui"}
LABELLED_ROWS = [
    (seed, generate_text(100, seed, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(3)
]


def reference_language_prediction(training_rows, text):
    def split_words(text):
        return regex.findall(
            r"\p{L}[\p{L}\p{M}]*", (text or "").replace("İ", "i").lower()
        )

    def extract_features(word, ngram_size):
        return (
            [f" {word} "[i : i + ngram_size] for i in range(len(word) + 3 - ngram_size)]
            if ngram_size
            else [word]
        )

    counts = defaultdict(Counter)
    labels = sorted({lang for *_, lang in training_rows})
    for _, sample, lang in training_rows:
        for ngram_size in range(6):
            counts[lang, ngram_size].update(
                feature
                for word in split_words(sample)
                for feature in extract_features(word, ngram_size)
            )
    totals = {key: counter.total() for key, counter in counts.items()}

    def score_word(word):
        for ngram_size in (0, 5, 4, 3, 2, 1):
            features = extract_features(word, ngram_size)
            frequencies = [
                [
                    counts[lang, ngram_size][feature] / totals[lang, ngram_size]
                    for lang in labels
                ]
                for feature in features
            ]
            if log_ratios := [
                [math.log(max(frequency / 5e-7, 1)) for frequency in row]
                for row in frequencies
                if any(row)
            ]:
                return np.mean(log_ratios, axis=0)

    if not (word_counts := Counter(split_words(text))):
        return "und", 0.0
    likelihoods = np.exp(
        np.average(
            list(map(score_word, word_counts)),
            axis=0,
            weights=list(word_counts.values()),
        )
    )
    return labels[likelihoods.argmax()], pytest.approx(
        likelihoods.max() / (likelihoods.sum() + 1)
    )


def test_edge_cases_and_unseen_words_match_reference(spark):
    ignored_rows = [
        (7, None, "north"),
        (8, "unlabelled words", None),
        (9, "123", "digits"),
        (None, "what", "und"),
    ]
    model = train_language_model(
        create_documents_df(spark, [*LABELLED_ROWS, *ignored_rows])
    )
    assert model.languages == ["north", "south"]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            ["Kalominesutakalo!", "quizhedüçobréqui", "ü", "\u0301", "mi" * 9000], 80
        ),
    ]
    actual = sorted(
        map(
            tuple, identify_languages(create_documents_df(spark, rows), model).collect()
        )
    )
    assert actual == [
        (doc_id, *reference_language_prediction(LABELLED_ROWS, text))
        for doc_id, text in sorted(drop_null_ids(rows))
    ]


def test_breaks_ties_alphabetically_and_filters_low_confidence_texts(spark):
    model = train_language_model(
        create_documents_df(spark, [(1, "same left", "b"), (2, "same wrry", "a")])
    )
    docs_df = create_documents_df(
        spark, [(1, "same"), (None, "left"), (3, "汉字"), (4, "42"), (5, None)]
    )
    assert (
        identify_languages(docs_df, model).filter("doc_id = 1").first().lang_pred == "a"
    )
    filtered_df = filter_known_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns and [
        row.text for row in filtered_df.collect()
    ] == ["left"]


def test_classifies_held_out_documents_without_label_leakage(spark, snapshot, tmp_path):
    rows = read_stored_rows(snapshot, columns=("doc_id", "text", "lang"))
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "leak" if doc_id in held_out_labels else lang,
        }
        for doc_id, text, lang in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(rows)
        and {row.doc_id for row in predictions if row.held_out}
        == held_out_labels.keys()
    )
    assert all(row.lang_pred != "leak" and 0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_empty_tables(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    assert identify_languages(
        create_documents_df(spark, [(1, "word")]), model
    ).collect() == [(1, "und", 0.0)]


def test_raises_when_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_MODEL_ROWS", 10)
    with pytest.raises(ValueError, match="raise min_share"):
        train_language_model(create_documents_df(spark, LABELLED_ROWS))
