"""Queries that run each operator with production settings on a source folder and summarize results per document.

The folder contains `documents.parquet` (doc_id, text, lang). Two of the queries also need `benchmark.parquet` (item_id,
text) or `labels.parquet` (doc_id, quality, toxic). Large outputs are reduced to checksums so that two runs, or two
copies of a corpus, can be compared.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from intakeboard.llm.arrays import lengths_to_offsets
from intakeboard.llm.corpus import read_table, select_texts
from intakeboard.llm.cross_entropy import score_documents, train_models
from intakeboard.llm.decontamination import flag_contaminated
from intakeboard.llm.languages import identify_languages, train_language_model
from intakeboard.llm.near_duplicates import find_near_duplicate_groups
from intakeboard.llm.packing import split_into_pieces, pack_pieces
from intakeboard.llm.repeats import remove_duplicate_substrings
from intakeboard.llm.secret_scan import (
    SECRET_KINDS,
    HIGH_ENTROPY_KIND,
    SECRET_PATTERNS,
    find_secrets,
)
from intakeboard.llm.token_counts import count_tokens
from intakeboard.llm.token_shards import read_token_shards, write_token_shards
from intakeboard.sources.folders import create_scratch_folder
from intakeboard.sources.id_sets import IdSet

TOKEN_LIMIT = 2048
FOLDS, HELD_OUT_FOLD = 4, 2


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read_table(spark, source, "documents"))


def packing_layout(spark: SparkSession, source: str) -> DataFrame:
    """Return the sequence id, offset and token id checksum of each document piece."""
    pieces = split_into_pieces(read_table(spark, source, "documents"))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of its deduplicated text."""
    return remove_duplicate_substrings(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all spans as a string.

    Spans cover the full pattern match, so an assignment runs from the credential name to the end of its value.
    """

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def to_full_match(span: Column) -> Column:
        kind_rank = array_position(lit(SECRET_KINDS), span.kind)
        return struct(
            span.match_start.alias("start"),
            kind_rank,
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        matches = sort_array(transform(spans, to_full_match))
        return array_join(
            transform(
                matches, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *map(count_kind, SECRET_PATTERNS),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != HIGH_ENTROPY_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.novelty").alias("max_novelty"),
    )


def stored_tokens(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write token shards (to a scratch folder by default) and read back each document's offset and checksum."""
    destination = destination or create_scratch_folder(spark, "token-shards")
    write_token_shards(read_table(spark, source, "documents"), destination)
    checksum = arrow_udf(_checksums, "long")("ids").alias("ids_crc32")
    return read_token_shards(spark, destination).select(
        "doc_id", "start", "n_tokens", checksum
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds TOKEN_LIMIT."""
    counts_df = count_tokens(read_table(spark, source, "documents"))
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item, and report the item with the highest overlap."""
    return flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document by its similarity to high-quality, non-toxic documents relative to the whole corpus."""
    texts = select_texts(read_table(spark, source, "documents"))
    high_quality_df = read_table(spark, source, "labels").filter(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    return score_documents(
        texts, train_models(IdSet(high_quality_df, "doc_id").keep(texts), texts)
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    docs = read_table(spark, source, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _checksums(ids: pa.Array) -> pa.Array:
    flat_ids = np.asarray(ids.flatten(), "<i4")
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )
