"""Exact token counts, including for documents that are too long to encode in one piece.

Long texts are split into overlapping chunks, which are encoded in parallel across executors. Near its edges a chunk may
be encoded differently from the full text. However, the tokenizer first pre-tokenizes a text into words from left to
right, and no token spans a word boundary. Two adjacent chunks are therefore aligned once both contain the same word,
with the same offsets and ids and far enough from both cut points: the left chunk is correct up to that word, and the
right chunk from there on. If any chunk boundary (`seam`) has no such word, the document is retried with a larger overlap.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    every,
    get,
    lead,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    try_element_at,
    when,
)

from intakeboard.llm.corpus import ColumnBatch, map_text_batches, select_texts
from intakeboard.llm.encoding import (
    ENCODING_BATCH_BYTES,
    CachingEncoder,
    broadcast_encoder,
)
from intakeboard.sources.folders import materialize

OVERLAP_GROWTH_FACTOR = 4
MIN_CHUNK_TO_OVERLAP_RATIO = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return each document's UTF-8 size (`n_bytes`) and the token count of its full text (`n_tokens`).

    No special tokens are added, but any that appear in a text are counted as special tokens. Null texts are treated as
    empty. Rows with a null id are dropped; duplicate rows are counted and returned separately.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    texts = select_texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = col("n_bytes") > chunk_chars

    def count_short_texts(batch: pa.RecordBatch) -> ColumnBatch:
        _, token_offsets = encoder.value.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": np.diff(token_offsets),
        }

    schema = "doc_id long, n_bytes long, n_tokens long"
    counts = map_text_batches(
        texts.filter(~is_long), count_short_texts, schema, ENCODING_BATCH_BYTES
    )
    pending = materialize(
        texts.filter(is_long).withColumn("row", monotonically_increasing_id())
    )
    while True:
        chunk_chars = max(chunk_chars, MIN_CHUNK_TO_OVERLAP_RATIO * overlap_chars)
        merged = materialize(
            _merge_chunk_counts(
                _encoded_chunks(pending, encoder, chunk_chars, overlap_chars)
            )
        )
        counts = counts.union(merged.filter("aligned").select(counts.columns))
        unaligned = merged.filter(~col("aligned"))
        if unaligned.isEmpty():
            return counts
        pending = materialize(pending.join(unaligned, "row", "left_semi"))
        overlap_chars *= OVERLAP_GROWTH_FACTOR


def _encoded_chunks(
    texts: DataFrame, encoder: Broadcast[CachingEncoder], size: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the token index of every word near its `head` and `tail` boundaries."""
    keys = ["row", "doc_id", "n_bytes"]
    schema = "row long, doc_id long, n_bytes long, seam long"

    def split_into_chunks(batch: pa.RecordBatch) -> ColumnBatch:
        chunks = [
            (row, seam, text[max(seam - overlap, 0) : seam + size + overlap])
            for row, text in enumerate(batch["text"].to_pylist())
            for seam in range(0, max(len(text) - overlap, 1), size)
        ]
        rows, seams, chunk_texts = map(list, zip(*chunks, strict=True))
        return {key: batch[key].take(rows) for key in keys} | {
            "seam": seams,
            "text": chunk_texts,
        }

    chunks = map_text_batches(
        texts, split_into_chunks, f"{schema}, text string"
    ).repartition("row", "seam")
    encode = partial(_encode_chunks, encoder, size, overlap)
    encoded_schema = (
        f"{schema}, tokens long, head map<string, long>, tail map<string, long>"
    )
    return map_text_batches(chunks, encode, encoded_schema, ENCODING_BATCH_BYTES)


def _encode_chunks(
    encoder: Broadcast[CachingEncoder], size: int, overlap: int, chunks: pa.RecordBatch
) -> ColumnBatch:
    # Cutting through a special token corrupts the encoding for up to that token's length in characters.
    reach = overlap - max(map(len, encoder.value.added_tokens), default=0)
    texts = chunks["text"].to_pylist()
    parts = [
        (
            _split_edges_and_middle(text, 2 * overlap)
            if encoder.value.splits_at_spaces
            else (text, "")
        )
        for text in texts
    ]
    middle_counts = np.diff(
        encoder.value.encode(pa.array([middle for _, middle in parts]))[1]
    ).tolist()
    token_counts, heads, tails = [], [], []
    for seam, (edges, middle), n_middle in zip(
        chunks["seam"].to_pylist(), parts, middle_counts, strict=True
    ):
        encoding, origin = encoder.value.tokenizer.encode(
            edges, add_special_tokens=False
        ), max(seam - overlap, 0)
        words_near = partial(
            _words_near_boundary,
            encoding.ids,
            encoding.offsets,
            encoding.word_ids,
            reach=reach,
        )
        token_counts.append(len(encoding) + n_middle)
        heads.append(words_near(origin, seam))
        tails.append(
            {
                word: index + n_middle
                for word, index in words_near(origin + len(middle), seam + size).items()
            }
        )
    map_type = pa.map_(pa.string(), pa.int64())
    new_columns = {
        "tokens": token_counts,
        "head": pa.array(heads, map_type),
        "tail": pa.array(tails, map_type),
    }
    return dict(zip(chunks.column_names, chunks.columns, strict=True)) | new_columns


def _split_edges_and_middle(text: str, edge_chars: int) -> tuple[str, str]:
    """Split a chunk at spaces into its concatenated edges and its middle, which needs no expensive offset tracking."""
    start = text.find(" ", edge_chars)
    end = text.rfind(" ", 0, -edge_chars)
    return (
        (text[:start] + text[end:], text[start:end]) if 0 <= start < end else (text, "")
    )


def _words_near_boundary(
    ids: list[int],
    offsets: list[tuple[int, int]],
    words: list[int],
    origin: int,
    seam: int,
    reach: int,
) -> dict[str, int]:
    """Map each complete word within `reach` of a chunk boundary, keyed by offsets and ids, to its first token's index."""
    first, end = (
        bisect_left(offsets, edge - origin, key=itemgetter(0))
        for edge in (seam - reach, seam + reach)
    )
    # Normalization may expand one character into two words, and the text cannot be split between those.
    word_starts = [
        i
        for i in range(max(first, 1), end)
        if words[i] != words[i - 1] and offsets[i - 1] < offsets[i]
    ]
    return {
        f"{origin + offsets[start][0]} {origin + offsets[stop][0]} {ids[start:stop]}": start
        for start, stop in pairwise(word_starts)
    }


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk counts per document. `n_tokens` is only valid if all chunk boundaries are `aligned`."""
    chunks = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy("row").orderBy("seam"))
    )
    anchor_word = get(array_intersect(map_keys("tail"), map_keys("next_head")), 0)
    tokens_before_next = try_element_at("tail", anchor_word) - try_element_at(
        "next_head", anchor_word
    )
    contribution = when(col("next_head").isNull(), col("tokens")).otherwise(
        tokens_before_next
    )
    return (
        chunks.withColumn("share", contribution)
        .groupBy("row", "doc_id", "n_bytes")
        .agg(
            F.sum("share").alias("n_tokens"),
            every(col("share").isNotNull()).alias("aligned"),
        )
    )
