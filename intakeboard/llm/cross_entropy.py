"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two word bigram models with the same vocabulary and smoothing are trained, one on the target (in-domain) corpus and
one on the background corpus. A document with lower cross-entropy under the target model resembles the target corpus.

With absolute discounting by D, where `discounted_mass(v)` is the total discount over all bigrams with context v,

    P(w | v) = (max(count(v, w) - D, 0) + discounted_mass(v) * P(w)) / count(v).

A token's loss therefore decomposes into a unigram cost for its word, plus a backoff cost for its context, minus a gain
if the bigram was observed. The number of costs and gains grows with the corpus, so both are kept in DataFrames.
Frequent entries are broadcast, and the rest are looked up with a join.

The model trained on the larger corpus would have lower loss on any text, which weakens the signal. Instead of
downsampling that corpus, it is counted in full and its counts are scaled to the size of the smaller one. The discount
applies to the scaled counts, so a bigram has a gain under that model only if its count exceeds D times the ratio of
the corpus sizes. The number of gains is thus bounded by the smaller corpus: for a fixed target, it does not keep
growing with the background.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    rint,
    spark_partition_id,
    try_divide,
)

from intakeboard.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums
from intakeboard.llm.corpus import (
    ColumnBatch,
    map_text_batches,
    materialize_and_clean_shuffle,
    select_texts,
)
from intakeboard.llm.words import split_words, hash_words
from intakeboard.operators.joins import lookup_join
from intakeboard.sources.folders import materialize, release_materialized

MODELS = ("target", "background")
BOUNDARY, UNKNOWN, FIRST_WORD = range(3)
# Losses are summed as fixed-point integers so that scores do not depend on row order.
FIXED_POINT_SCALE = 1 << 20
MAX_FREQUENT_WORDS = 1_000_000


@dataclass(frozen=True)
class BigramModels:
    """Target and background models with a shared vocabulary. `pair` is the bigram ID, `context * symbols + word`."""

    vocabulary: DataFrame
    """One row per token ID (`symbol`): word hash (`key`), relative frequency in the target (`share`) and background
    (`background_share`), and the combined unigram and backoff cost under each model."""
    symbols: int
    gains: DataFrame
    """One row per bigram retained by either model: relative background frequency (`share`) and gain under each."""
    background: DataFrame | None
    """The original background DataFrame if it has a bigint `doc_id`, otherwise None."""
    background_tokens: DataFrame
    """The background encoded as token IDs, kept to avoid a second vocabulary lookup when it is scored."""


def train_models(
    target: DataFrame,
    background: DataFrame,
    *,
    discount: float = 1.0,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> BigramModels:
    """Train both models on the full `text` of every row. Null and empty texts are ignored.

    Words are split on whitespace, lowercased and identified by a 64-bit hash. The vocabulary has no size limit and
    contains every word that occurs at least twice in the target; all other words map to one unknown token. With the
    default discount, a bigram seen once has no gain, so a document benefits little from being in the training data.

    At most `frequent_words` words are broadcast. This limit does not affect the models.
    """
    if not (0 < discount <= 1 and frequent_words > 0):
        raise ValueError(
            "discount must lie in (0, 1], and frequent_words must be positive"
        )
    id_columns = ["doc_id"] if ("doc_id", "bigint") in background.dtypes else []
    corpora = [
        target.select("text").filter(col("text") != ""),
        background.select(*id_columns, "text").fillna(""),
    ]
    words, vocab_size = _build_vocabulary(corpora[0])

    target_tokens, background_tokens = (
        _encode_texts(texts, words, frequent_words) for texts in corpora
    )
    bigrams = _count_bigrams([target_tokens, background_tokens], vocab_size)
    release_materialized(target_tokens)
    counts = bigrams.withColumns(
        {"context": expr(f"pair div {vocab_size}"), "word": col("pair") % vocab_size}
    )
    corpus_sizes = {
        name: size or 0
        for name, size in zip(
            MODELS, counts.agg(*map(F.sum, MODELS)).first(), strict=True
        )
    }
    scale_factors = {
        name: min(filter(None, corpus_sizes.values())) / size if size else 1.0
        for name, size in corpus_sizes.items()
    }
    scaled_counts = {name: col(name) * factor for name, factor in scale_factors.items()}
    discounts = {
        name: least(count, lit(discount)) for name, count in scaled_counts.items()
    }
    exceeds_discount = greatest(*scaled_counts.values()) > discount

    # The boundary token ends one document and starts the next, so each token has equal word and context counts.
    unigram_counts = [
        (F.sum(name) * scale_factors[name]).alias(f"{name}_uses") for name in MODELS
    ]
    discounted_mass = [
        F.sum(discounts[name]).alias(f"{name}_spared") for name in MODELS
    ]
    token_stats = materialize_and_clean_shuffle(
        counts.groupBy(col("context").alias("symbol")).agg(
            *unigram_counts, *discounted_mass
        )
    )

    def unigram_probability(name: str) -> Column:
        return (col(f"{name}_uses") + 1) / (
            corpus_sizes[name] * scale_factors[name] + vocab_size
        )

    def token_cost(name: str) -> Column:
        backoff_weight = coalesce(
            try_divide(f"{name}_spared", f"{name}_uses"), lit(1.0)
        )
        return _to_fixed_point(-log2(unigram_probability(name) * backoff_weight)).alias(
            name
        )

    def bigram_gain(name: str) -> Column:
        ratio = try_divide(
            scaled_counts[name] - discounts[name],
            col(f"{name}_spared") * unigram_probability(name),
        )
        return _to_fixed_point(log2(1 + greatest(ratio, lit(0.0)))).alias(name)

    retained_bigrams = counts.filter(exceeds_discount)
    for join_key, suffix in [("context", "spared"), ("word", "uses")]:
        retained_bigrams = lookup_join(
            retained_bigrams,
            token_stats.select(
                col("symbol").alias(join_key), *(f"{name}_{suffix}" for name in MODELS)
            ),
            join_key,
        )
    bigram_frequency = (col("background") / max(corpus_sizes["background"], 1)).alias(
        "share"
    )
    gains = materialize_and_clean_shuffle(
        retained_bigrams.select("pair", bigram_frequency, *map(bigram_gain, MODELS))
    )
    word_stats = words.join(token_stats, "symbol", "left").fillna(
        0, token_stats.columns
    )
    word_frequency = col("background_uses") / max(
        corpus_sizes["background"] * scale_factors["background"], 1
    )
    vocabulary = materialize_and_clean_shuffle(
        word_stats.select(
            *words.columns,
            word_frequency.alias("background_share"),
            *map(token_cost, MODELS),
        )
    )
    release_materialized(words, bigrams, token_stats)
    return BigramModels(
        vocabulary,
        vocab_size,
        gains,
        background if id_columns else None,
        background_tokens,
    )


def score_documents(
    docs: DataFrame,
    models: BigramModels,
    frequent_pairs: int = 1 << 22,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return each document's `n_tokens`, its bits per token under each model, and their difference as `score`.

    A lower score means closer to the target. The end of a document counts as a token. A null text or one without words
    has zero tokens and null metrics. Rows with a null ID are dropped, and rows with the same ID are scored together.

    Bigrams with a relative frequency above `1 / frequent_pairs` (at most `frequent_pairs` of them) are broadcast and
    looked up map-side. Only the remaining bigrams are joined, so the join has no hot keys. The same applies to words
    and `frequent_words`. Neither parameter affects the scores.

    To score the background, pass the same DataFrame object used for training to avoid rereading and reshuffling its text.
    """
    vocab_size = models.symbols
    is_frequent = col("share") > 1 / frequent_pairs
    frequent_gains = models.gains.filter(is_frequent).select("pair", *MODELS).toArrow()
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(
        frequent_gains.combine_chunks()
    )

    def compute_partial_losses(rows: pa.Table, tokens: pa.Table) -> pa.Table:
        bigrams = _bigram_ids(tokens["symbol"].to_numpy(), vocab_size)
        offsets = lengths_to_offsets(rows["n_tokens"].to_numpy())
        indices = (
            pc.index_in(bigrams, value_set=broadcast_gains.value["pair"])
            .fill_null(-1)
            .to_numpy()
        )
        is_rare = indices < 0
        losses = {
            name: row_sums(
                tokens[name].to_numpy()
                - np.append(broadcast_gains.value[name], 0)[indices],
                offsets,
            )
            for name in MODELS
        }
        rare_bigrams = pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare)[offsets], bigrams[is_rare]
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": rows["n_tokens"],
                **losses,
                "rare": rare_bigrams,
            }
        )

    schema = (
        "doc_id long, n_tokens long, target long, background long, rare array<long>"
    )
    if docs is models.background:
        partial_losses, rare_costs = _map_background(
            models, frequent_words, compute_partial_losses, schema
        )
        loss_terms = partial_losses.drop("rare").union(
            rare_costs.select("doc_id", lit(0), *MODELS)
        )
    else:
        vocabulary = models.vocabulary.drop("background_share")
        partial_losses = _map_tokens(
            select_texts(docs),
            vocabulary,
            frequent_words,
            compute_partial_losses,
            schema,
        )
        loss_terms = partial_losses.drop("rare")
    rare_gains = lookup_join(
        partial_losses.select("doc_id", explode("rare").alias("pair")),
        models.gains.filter(~is_frequent),
        "pair",
    )
    loss_terms = loss_terms.union(
        rare_gains.select("doc_id", lit(0), *(-col(name) for name in MODELS))
    )
    bits_per_token = [
        (try_divide(F.sum(name), F.sum("n_tokens")) / FIXED_POINT_SCALE).alias(
            f"{name}_bits"
        )
        for name in MODELS
    ]
    scored = loss_terms.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), *bits_per_token
    )
    return scored.withColumn("score", col("target_bits") - col("background_bits"))


def _to_fixed_point(bits: Column) -> Column:
    return rint(bits * FIXED_POINT_SCALE).cast("long")


def _split_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `split_words`, but replace each distinct word with a case-insensitive hash key."""
    distinct_words, codes, offsets = split_words(texts)
    return hash_words(pc.utf8_lower(distinct_words)).view(np.int64), codes, offsets


def _build_vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the vocabulary (`symbol`, `key`, `share`) of words that occur at least twice, and its size.

    The boundary and unknown tokens have a null key, and an infinite `share` so that they are always broadcast.
    """

    def count_words(batch: pa.RecordBatch) -> ColumnBatch:
        keys, codes, _ = _split_word_keys(batch["text"])
        return {"key": keys, "uses": np.bincount(codes)}

    spark = texts.sparkSession
    partial_counts = map_text_batches(texts, count_words, "key long, uses long")
    word_counts = materialize_and_clean_shuffle(
        partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    )
    total_words = word_counts.agg(F.sum("uses")).first()[0] or 1

    # The low 33 bits hold the row index within a partition, so token IDs are assigned without a single-partition shuffle.
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id() % (1 << 33),
    }
    repeated_words = materialize(
        word_counts.filter(col("uses") >= 2).withColumns(position_columns)
    )
    partition_counts = repeated_words.groupBy("part").count().toArrow()
    partition_offsets = FIRST_WORD + lengths_to_offsets(
        partition_counts["count"].to_numpy()
    )
    if partition_offsets[-1] > 1 << 31:
        raise OverflowError(
            f"The pairs of {partition_offsets[-1]} symbols cannot be numbered"
        )
    indexed_words = repeated_words.join(
        broadcast(
            spark.createDataFrame(
                partition_counts.append_column("first", [partition_offsets[:-1]])
            )
        ),
        "part",
    )
    special_tokens = spark.range(FIRST_WORD, numPartitions=1).select(
        "id", lit(None).cast("long"), lit(np.inf)
    )
    words = special_tokens.union(
        indexed_words.select(
            col("first") + col("place"), "key", col("uses") / total_words
        )
    )
    vocabulary = materialize(words.toDF("symbol", "key", "share"))
    release_materialized(word_counts, repeated_words)
    return vocabulary, int(partition_offsets[-1])


def _map_tokens(
    texts: DataFrame,
    vocabulary: DataFrame,
    frequent_words: int,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Tokenize each batch of texts, map it to rows matching `schema`, and materialize the result.

    `function` receives the batch's rows with `n_tokens` in place of `text`, and the vocabulary entry for each token.
    Words that are not broadcast are looked up once per batch, so the vocabulary join has no hot keys.
    """
    is_frequent = col("share") > 1 / frequent_words
    frequent_vocab = (
        vocabulary.filter(is_frequent).drop("share").toArrow().sort_by("symbol")
    )
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        frequent_vocab.combine_chunks()
    )

    def tokenize_batch(batch: pa.RecordBatch) -> ColumnBatch:
        keys, codes, offsets = _split_word_keys(batch["text"])
        indices = (
            pc.index_in(keys, value_set=broadcast_vocab.value["key"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_rare = indices < 0
        has_words = np.diff(offsets) > 0
        indices[is_rare] = len(broadcast_vocab.value) + np.arange(is_rare.sum())
        rows = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(offsets) + has_words)
        )
        return {
            "rows": pa.ListArray.from_arrays([0, len(rows)], rows.to_struct_array()),
            "places": [
                _compress_ints(
                    np.insert(indices[codes], offsets[1:][has_words], BOUNDARY)
                )
            ],
            "rare": [keys[is_rare]],
        }

    def resolve_and_apply(batch: pa.Table, rare_entries: pa.Table) -> pa.Table:
        frequent_entries = broadcast_vocab.value.drop_columns("key")
        indices = _decompress_ints(batch["places"][0].as_py())
        entry_indices = np.append(
            np.arange(len(frequent_entries)),
            np.full(batch["n_rare"][0].as_py(), UNKNOWN),
        )
        entry_indices[len(frequent_entries) + rare_entries["place"].to_numpy()] = len(
            frequent_entries
        ) + np.arange(len(rare_entries))
        entries = pa.table(
            {
                name: np.append(frequent_entries[name], rare_entries[name])
                for name in frequent_entries.column_names
            }
        )
        return function(
            pa.Table.from_struct_array(batch["rows"][0].values),
            entries.take(entry_indices[indices]),
        )

    tokenized = map_text_batches(
        texts,
        tokenize_batch,
        f"rows array<{_row_schema(texts)}>, places binary, rare array<long>",
    )
    batches = materialize(
        tokenized.withColumn("portion", monotonically_increasing_id())
    )
    rare_keys = batches.select(
        col("portion").alias("asker"), posexplode("rare").alias("place", "key")
    )
    grouped_matches = (
        lookup_join(rare_keys, vocabulary.filter(~is_frequent).drop("share"), "key")
        .drop("key")
        .groupBy("asker")
    )
    grouped_batches = batches.select(
        "portion", "rows", "places", F.size("rare").alias("n_rare")
    ).groupBy("portion")
    result = materialize_and_clean_shuffle(
        grouped_batches.cogroup(grouped_matches).applyInArrow(resolve_and_apply, schema)
    )
    release_materialized(batches)
    return result


def _encode_texts(
    texts: DataFrame, vocabulary: DataFrame, frequent_words: int
) -> DataFrame:
    """Encode each batch as one row: its `rows` with `n_tokens` in place of `text`, and compressed IDs in `tokens`."""

    def pack_batch(rows: pa.Table, tokens: pa.Table) -> pa.Table:
        nested_rows = pa.ListArray.from_arrays(
            [0, len(rows)], rows.to_struct_array().combine_chunks()
        )
        return pa.table(
            {
                "rows": nested_rows,
                "tokens": [_compress_ints(tokens["symbol"].to_numpy())],
            }
        )

    return _map_tokens(
        texts,
        vocabulary,
        frequent_words,
        pack_batch,
        f"rows array<{_row_schema(texts)}>, tokens binary",
    )


def _map_background(
    models: BigramModels,
    frequent_words: int,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> tuple[DataFrame, DataFrame]:
    """Like `_map_tokens`, but for the already encoded background. Materializes nothing and drops rows with a null ID.

    `function` receives a cost of 0 for words that are not broadcast. The second DataFrame holds the `doc_id` and costs
    for each occurrence of those words. Words are broadcast by background frequency here, so the join has no hot keys.
    """
    is_frequent = col("background_share") > 1 / frequent_words
    frequent_costs = (
        models.vocabulary.filter(is_frequent).select("symbol", *MODELS).toArrow()
    )
    broadcast_costs = models.vocabulary.sparkSession.sparkContext.broadcast(
        frequent_costs.combine_chunks()
    )

    def apply_with_costs(
        rows: pa.Table, tokens: np.ndarray, indices: np.ndarray
    ) -> pa.Table:
        costs = {
            name: np.append(broadcast_costs.value[name], 0)[indices] for name in MODELS
        }
        return function(rows, pa.table({"symbol": tokens, **costs}))

    def extract_rare_words(
        rows: pa.Table, tokens: np.ndarray, indices: np.ndarray
    ) -> pa.Table:
        is_rare = indices < 0
        row_indices = offsets_to_row_indices(
            lengths_to_offsets(rows["n_tokens"].to_numpy())
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"].take(row_indices[is_rare]),
                "symbol": tokens[is_rare],
            }
        )

    def map_encoded_batches(
        transform: Callable[..., pa.Table], output_schema: str
    ) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, compressed_tokens in zip(
                    batch["rows"], batch["tokens"], strict=True
                ):
                    tokens = _decompress_ints(compressed_tokens.as_py())
                    indices = (
                        pc.index_in(tokens, value_set=broadcast_costs.value["symbol"])
                        .fill_null(-1)
                        .to_numpy()
                    )
                    yield from transform(
                        pa.Table.from_struct_array(rows.values), tokens, indices
                    ).to_batches()

        return models.background_tokens.mapInArrow(run, output_schema).filter(
            col("doc_id").isNotNull()
        )

    rare_costs = lookup_join(
        map_encoded_batches(extract_rare_words, "doc_id long, symbol long"),
        models.vocabulary.filter(~is_frequent),
        "symbol",
    )
    return map_encoded_batches(apply_with_costs, schema), rare_costs


def _row_schema(texts: DataFrame) -> str:
    return (
        texts.drop("text")
        .withColumn("n_tokens", lit(0).cast("long"))
        .schema.simpleString()
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with Zstandard. They are byte-shuffled first, since the high-order bytes vary little."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.stack(list(byte_planes), axis=1).view("<i4").ravel().astype(np.int64)


def _bigram_ids(tokens: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return the bigram ID of each token and its predecessor. The final boundary wraps around as the first context."""
    return np.roll(tokens, 1) * vocab_size + tokens


def _count_bigrams(encoded_corpora: list[DataFrame], vocab_size: int) -> DataFrame:
    """Count the occurrences of each bigram (`pair`) in the target and background corpora."""

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in batch["tokens"]:
                bigrams, counts = np.unique(
                    _bigram_ids(_decompress_ints(tokens.as_py()), vocab_size),
                    return_counts=True,
                )
                yield pa.record_batch({"pair": bigrams, "uses": counts})

    target, background = (
        tokens.mapInArrow(count_per_batch, "pair long, uses long").withColumnRenamed(
            "uses", name
        )
        for name, tokens in zip(MODELS, encoded_corpora, strict=True)
    )
    partial_counts = target.unionByName(background, allowMissingColumns=True)
    return materialize_and_clean_shuffle(
        partial_counts.fillna(0)
        .groupBy("pair")
        .agg(*(F.sum(name).alias(name) for name in MODELS))
    )
