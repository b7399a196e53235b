"""Word-based language identification with backoff to character n-grams (based on Jauhiainen et al., 2016).

A word in the vocabulary of any language is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known n-grams, using the longest n-gram size that has a match. A text's score for a language
is the mean over its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from intakeboard.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from intakeboard.llm.corpus import (
    ColumnBatch,
    map_text_batches,
    apply_text_udf,
    select_texts,
)
from intakeboard.llm.words import (
    TokenizedTexts,
    factorize_windows,
    split_words,
    window_starts,
)
from intakeboard.operators.joins import lookup_join
from intakeboard.sources.folders import materialize

UNDETERMINED = "und"
WHOLE_WORD = 0
# Smoothing: a feature unseen in a language is assumed to be this many times rarer than the model's frequency cutoff.
UNSEEN_PENALTY = 10
MAX_MODEL_ROWS = 10_000_000


class FeatureWeights(NamedTuple):
    """Sparse (CSR) feature-by-language matrix for one n-gram size. Weights are log-likelihood ratios against unseen."""

    features: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    evidence: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    levels: dict[int, FeatureWeights]
    """Feature weights keyed by n-gram size (or WHOLE_WORD), in backoff order."""


def train_language_model(
    docs: DataFrame, max_ngram_size: int = 5, min_share: float = 5e-6
) -> LanguageModel:
    """Train a model by counting words and character n-grams in the full `text` of every row labelled with a `lang`.

    Features with a relative frequency below `min_share` within their language and n-gram size are pruned, so the model
    does not grow with the corpus. Raises ValueError if the model is still too large to broadcast.
    """
    labelled = docs.select("text", "lang").filter(
        col("text").isNotNull() & (col("lang") != UNDETERMINED)
    )
    group_cols = ["lang", "size", "text"]
    sum_counts = F.sum("uses").alias("uses")
    schema = "lang string, size int, text string, uses long"
    word_counts = materialize(
        map_text_batches(labelled, _count_words, schema)
        .groupBy(group_cols)
        .agg(sum_counts)
    )
    ngram_counts = map_text_batches(
        word_counts, partial(_count_ngrams, max_ngram_size), schema, size=1 << 20
    )
    counts = word_counts.union(
        materialize(ngram_counts.groupBy(group_cols).agg(sum_counts))
    )

    totals = materialize(
        counts.groupBy("lang", "size").agg(F.sum("uses").alias("total"))
    )
    frequency = col("uses") / col("total")
    features = lookup_join(counts, totals, ["lang", "size"]).filter(
        frequency >= min_share
    )
    features = materialize(
        features.select(
            *group_cols, log(frequency * UNSEEN_PENALTY / min_share).alias("evidence")
        )
    )
    if (n_rows := features.count()) > MAX_MODEL_ROWS:
        raise ValueError(
            f"A model of {n_rows} rows is too large to broadcast; raise min_share"
        )

    table = features.toArrow().sort_by([("text", "ascending"), ("lang", "ascending")])
    languages = pc.unique(table["lang"]).sort()
    sizes = [WHOLE_WORD, *range(max_ngram_size, 0, -1)]
    levels = {
        size: _build_feature_weights(table.filter(pc.field("size") == size), languages)
        for size in sizes
    }
    return LanguageModel(languages.to_pylist(), levels)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct with the most likely language as `lang_pred` and a `score` between 0 and 1.

    The score is that language's probability for an average word of the text, normalized over all languages plus an
    unknown-language baseline. Ties are broken by language sort order. The result is UNDETERMINED with a score of 0 if
    the text is null or has no letters, or if the model is empty.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: _predict(texts, broadcast_model.value),
        "struct<lang_pred: string, score: double>",
        text,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `lang_pred` and `score` per document. Rows with a null id are dropped; duplicate rows are preserved."""
    return (
        select_texts(docs)
        .select("doc_id", predict_language("text", model).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, score_threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose language score exceeds `score_threshold`, preserving all columns.

    The default requires the predicted language to be more likely than all alternatives combined.
    """
    return docs.filter(predict_language("text", model)["score"] > score_threshold)


def _split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of letters and combining marks."""
    return split_words(texts).rewritten(
        lambda words: pc.replace_substring_regex(
            pc.utf8_lower(words), r"[^\pL\pM]\PL*|^\PL+", " "
        )
    )


def _char_ngrams(words: pa.Array, size: int) -> TokenizedTexts:
    """Return the character n-grams of each word, padded with a space on both sides, or the word itself for WHOLE_WORD."""
    if size == WHOLE_WORD:
        return TokenizedTexts(words, np.arange(len(words)), np.arange(len(words) + 1))
    padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
    starts, offsets = window_starts(
        lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2), size
    )
    distinct, codes = factorize_windows(
        np.frombuffer(padded.encode("utf-32-le"), "<u4"), starts, size
    )
    return TokenizedTexts(
        pa.array(distinct.view(f"<U{size}").ravel().tolist(), pa.string()),
        codes,
        offsets,
    )


def _count_features(
    features: TokenizedTexts, size: int, labels: pa.Array, weights: np.ndarray
) -> pa.Table:
    """Count feature occurrences per language, given the language label and weight of each row."""
    labels = pc.dictionary_encode(labels)
    row_indices = offsets_to_row_indices(features.bounds)
    occurrences = pa.table(
        {
            "label": labels.indices.take(row_indices),
            "code": features.codes,
            "uses": weights[row_indices],
        }
    )
    counts = occurrences.group_by(["label", "code"], use_threads=False).aggregate(
        [("uses", "sum")]
    )
    return pa.table(
        {
            "lang": labels.dictionary.take(counts["label"]),
            "size": np.full(len(counts), size),
            "text": features.distinct.take(counts["code"]),
            "uses": counts["uses_sum"],
        }
    )


def _count_words(docs: pa.RecordBatch) -> ColumnBatch:
    return _count_features(
        _split_letter_words(docs["text"]),
        WHOLE_WORD,
        docs["lang"],
        np.ones(len(docs), np.int64),
    )


def _count_ngrams(longest: int, words: pa.RecordBatch) -> ColumnBatch:
    return pa.concat_tables(
        _count_features(
            _char_ngrams(words["text"], size),
            size,
            words["lang"],
            words["uses"].to_numpy(),
        )
        for size in range(1, longest + 1)
    )


def _build_feature_weights(table: pa.Table, languages: pa.Array) -> FeatureWeights:
    features = pc.dictionary_encode(table["text"].combine_chunks())
    return FeatureWeights(
        features.dictionary,
        lengths_to_offsets(np.bincount(features.indices)),
        pc.index_in(table["lang"], value_set=languages).to_numpy(),
        table["evidence"].to_numpy(),
    )


def _score_words(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return a score matrix of shape (n_languages, n_words)."""
    scores = np.zeros((len(model.languages), len(words)))
    unscored = np.arange(len(words))
    for size, level in model.levels.items():
        features = _char_ngrams(words.take(unscored), size)
        feature_ids = (
            pc.index_in(features.distinct, value_set=level.features)
            .fill_null(-1)
            .to_numpy()[features.codes]
        )
        word_ids = unscored[offsets_to_row_indices(features.bounds)][feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        match_counts = np.bincount(word_ids, minlength=len(words))
        language_counts = level.bounds[feature_ids + 1] - level.bounds[feature_ids]
        entries = concat_ranges(level.bounds[feature_ids], language_counts)
        word_ids = np.repeat(word_ids, language_counts)
        flat_indices = level.languages[entries].astype(np.int64) * len(words) + word_ids
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            level.evidence[entries] / match_counts[word_ids],
        )
        unscored = unscored[match_counts[unscored] == 0]
    return scores


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = _split_letter_words(texts)
    row_indices = offsets_to_row_indices(words.bounds)
    word_counts = np.diff(words.bounds)
    score_sums = [
        np.bincount(row_indices, word_scores[words.codes], len(texts))
        for word_scores in _score_words(words.distinct, model)
    ]
    # The last row is the unknown-language baseline, for which every feature is unseen.
    likelihoods = np.exp(
        np.array([*score_sums, np.zeros(len(texts))]) / np.maximum(word_counts, 1)
    )
    best_indices = np.where(
        word_counts > 0, likelihoods.argmax(axis=0), len(model.languages)
    )
    scores = np.where(
        best_indices < len(model.languages),
        likelihoods.max(axis=0) / likelihoods.sum(axis=0),
        0.0,
    )
    predictions = pa.array([*model.languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])
