"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from a length histogram, whose size depends on the sequence length, not the corpus size.
Spark then assigns each piece to a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from intakeboard.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from intakeboard.llm.corpus import ColumnBatch, map_text_batches, select_texts
from intakeboard.llm.encoding import (
    ENCODING_BATCH_BYTES,
    EOS_TOKEN_ID,
    broadcast_encoder,
)
from intakeboard.sources.folders import materialize

MAX_SEQUENCE_LENGTH = 4096
SALT_BUCKETS = 1024
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
]

PackingPattern = tuple[tuple[int, int], ...]
"""What a sequence holds: pairs of a length and the number of pieces of that length, longest first."""


def split_into_pieces(
    docs: DataFrame,
    max_length: int = MAX_SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents, append `eos_id`, and split them into pieces of `max_length` tokens plus a remainder.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, and `ids` as
    little-endian 32-bit integers. Null or empty text yields only the EOS token. Rows with a null id are dropped, and
    duplicate rows are each tokenized.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def split_batch(batch: pa.RecordBatch) -> ColumnBatch:
        token_ids, doc_offsets = encoder.value.encode_documents(batch["text"], eos_id)
        piece_counts = -(-np.diff(doc_offsets) // max_length)
        rows = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        starts = concat_ranges(0, piece_counts) * max_length
        doc_tokens = np.diff(doc_offsets)[rows]
        lengths = np.minimum(doc_tokens - starts, max_length)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "ids": to_binary_array(
                token_ids.astype("<u4"), lengths_to_offsets(lengths)
            ),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_text_batches(
        select_texts(docs), split_batch, schema, ENCODING_BATCH_BYTES
    )


def pack_pieces(pieces: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence.

    Requires `doc_id`, `start` and `length`; other columns are passed through. Ties between equal lengths are broken
    by `doc_id` and `start`, so the layout is deterministic regardless of partitioning.
    """
    pieces = materialize(pieces)
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have between 1 and {max_length} tokens"
        )
    plan = np.array(
        list(_iter_slots(shortest_pack_first(histogram, max_length))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    # Use an Arrow table: a list of rows would start a second pool of Python workers on every executor.
    slots_df = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=_SLOT_COLUMNS)
    )
    slot_index = col("rank") - col("first_rank")
    # Safe to broadcast: there are at most three patterns per length, regardless of corpus size.
    candidates_df = _rank_within_length(pieces).join(broadcast(slots_df), "length")
    return candidates_df.filter(
        (slot_index >= 0) & (col("rank") < col("end_rank"))
    ).select(
        *(
            col("piece")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ),
        (
            col("first_sequence") + call_function("div", slot_index, col("repeats"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("repeats") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed_df: DataFrame, max_length: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, the start `offsets` of its pieces, and `ids` padded with `pad_id`.

    Sequences whose length is a power of two can be batched directly and are not padded.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = rpad("ids", 4 * max_length, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[tuple[PackingPattern, int]]:
    """Return the packing patterns for a length histogram, each with the number of sequences that use it.

    Pieces are placed longest first, always into the shortest packs. New packs are created when no existing one fits.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= max_length:
            pack_length, pattern, count = heapq.heappop(packs)
            assigned = min(count, remaining)
            heapq.heappush(
                packs,
                (pack_length + length, _extend_pattern(pattern, length), assigned),
            )
            if count > assigned:
                heapq.heappush(packs, (pack_length, pattern, count - assigned))
            remaining -= assigned
        max_repeats = max_length // length
        for repeats, count in [
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ]:
            if repeats and count:
                heapq.heappush(packs, (repeats * length, ((length, repeats),), count))
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _extend_pattern(pattern: PackingPattern, length: int) -> PackingPattern:
    last_length, repeats = pattern[-1]
    return (
        (*pattern[:-1], (length, repeats + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _iter_slots(
    patterns: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_COLUMNS` row for each length in each pattern, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, repeats, sequence_id, offset
            next_rank[length] += count * repeats
            offset += length * repeats
        sequence_id += count


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each `piece` with its `length` and its `rank` within that length, salting to avoid skew."""
    salt = pmod(xxhash64("doc_id", "start"), lit(SALT_BUCKETS))
    salted_df = pieces.select("length", salt.alias("lane"), struct("*").alias("piece"))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    buckets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("before"))
    )
    bucket_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy("piece.doc_id", "piece.start")
    )
    rank = (col("before") + bucket_rank - 1).alias("rank")
    return salted_df.join(buckets_df, ["length", "lane"]).select(
        "length", "piece", rank
    )
