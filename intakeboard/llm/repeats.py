"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier anywhere in the corpus.

A window is any `min_bytes`-byte substring of a document. A single task cannot sort all suffixes of the corpus, so the
text is first partitioned into shards such that identical windows always land in the same shard.

1. A window's minimizer (`anchor`) is its `anchor_bytes`-byte substring with the lowest hash. Identical windows have the
   same minimizer, and adjacent windows usually share one. Windows whose minimizer occurs only once cannot be
   duplicates and are skipped.
2. All windows with the same minimizer get the same shard key (`home`), derived from one of the minimizer's locations.
   The minimizers of a duplicated passage agree on that location, so the passage is shuffled as long segments
   (`stretches`) with little overlap.
3. Identical segments are deduplicated first, so each is suffix-sorted only once.
4. A phrase that is common in many different contexts skews its shard key. Those segments are repartitioned using
   whole windows as minimizers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from intakeboard.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix64,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
)
from intakeboard.llm.corpus import (
    ColumnBatch,
    map_groups,
    map_text_batches,
    materialize_and_clean_shuffle,
    select_texts,
)
from intakeboard.llm.suffixes import permuted_lcp_array, suffix_array
from intakeboard.operators.joins import lookup_join
from intakeboard.sources.folders import release_materialized
from intakeboard.sources.id_sets import IdSet

SHARD_KEY_BYTES = 1024
MAX_SEGMENT_WINDOWS = 2 * SHARD_KEY_BYTES
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication settings. `min_bytes` is the minimum duplicate length; the other sizes only affect performance."""

    min_bytes: int = 100
    anchor_bytes: int = 40
    shard_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not 8 <= self.anchor_bytes <= self.min_bytes:
            raise ValueError("anchor_bytes must lie between 8 and min_bytes")


def remove_duplicate_substrings(
    docs: DataFrame, rule: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each document's `n_bytes`, maximal removed `spans` (UTF-8 byte offsets), and remaining bytes (`kept`).

    A byte is removed if it lies in a window that also occurs earlier: in a document with a lower id, or at a lower
    offset in the same document. Windows are compared on the original input. A span boundary may split a multi-byte
    character, so `kept` is binary.

    Null text is treated as empty, and rows with a null id are dropped. Rows that share an id have no order among
    themselves; each is returned with all spans found for that id removed.
    """
    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    spans_df = _find_duplicate_spans(
        texts.withColumn("start", lit(0).cast("long")), rule
    )
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_text_batches(
        texts.join(materialize_and_clean_shuffle(doc_spans_df), "doc_id", "left"),
        _remove_spans,
        schema,
    )


def _find_duplicate_spans(pieces: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    """Return possibly overlapping spans covering every window in `pieces` that duplicates an earlier one."""
    segments_df = materialize_and_clean_shuffle(
        _candidate_segments(pieces, rule).withColumn("digest", sha2("text", 256))
    )
    location = struct("doc_id", "start")
    text_bytes = octet_length("text")
    earliest_df = segments_df.groupBy("digest", "home").agg(
        F.min(location).alias("first"), any_value("text").alias("text")
    )
    earliest_df = materialize_and_clean_shuffle(earliest_df)
    duplicates_df = lookup_join(
        segments_df, earliest_df.drop("text"), ["digest", "home"]
    ).filter(location > col("first"))
    spans_df = materialize_and_clean_shuffle(
        duplicates_df.select("doc_id", "start", "end")
    )
    release_materialized(segments_df)

    distinct_df = earliest_df.select("home", "first.*", "text")
    key_sizes_df = distinct_df.groupBy("home").agg(F.sum(text_bytes).alias("load"))
    total_bytes, max_key_bytes = key_sizes_df.agg(F.sum("load"), F.max("load")).first()
    if not total_bytes:
        return spans_df
    if max_key_bytes > rule.shard_bytes and rule.anchor_bytes < rule.min_bytes:
        skewed_keys_df = materialize_and_clean_shuffle(
            key_sizes_df.filter(col("load") > rule.shard_bytes)
        )
        skewed_segments_df = lookup_join(
            distinct_df, skewed_keys_df, "home", "left_semi"
        ).drop("home")
        spans_df = spans_df.union(
            _find_duplicate_spans(
                skewed_segments_df, replace(rule, anchor_bytes=rule.min_bytes)
            )
        )
        distinct_df = lookup_join(distinct_df, skewed_keys_df, "home", "left_anti")
    sharded_df = distinct_df.withColumn(
        "shard", pmod(xxhash64("home"), lit(math.ceil(total_bytes / rule.shard_bytes)))
    )
    find_in_shard = partial(_find_duplicates_in_shard, rule.min_bytes)
    return spans_df.union(
        map_groups(
            sharded_df, ["shard"], find_in_shard, "doc_id long, start long, end long"
        )
    )


def _candidate_segments(pieces: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    """Return the segments of `pieces` that may contain duplicate windows, each with its shard key (`home`)."""
    schema = (
        "anchor long, doc_id long, start long, offset int, windows int, occurrences int"
    )
    runs_df = map_text_batches(
        pieces, partial(_minimizer_runs, rule), schema, size=1 << 20
    )
    location_key = shiftright(xxhash64("doc_id"), 1) + floor(
        (col("start") + col("offset")) / SHARD_KEY_BYTES
    )
    shard_keys_df = runs_df.groupBy("anchor").agg(
        F.min(location_key).alias("home"), F.sum("occurrences").alias("total")
    )
    piece_runs_df = materialize_and_clean_shuffle(
        lookup_join(runs_df, shard_keys_df.filter(col("total") > 1), "anchor")
        .groupBy("doc_id", "start")
        .agg(
            sort_array(collect_list(struct("offset", "windows", "home"))).alias("runs")
        )
    )
    candidates_df = (
        IdSet(piece_runs_df, "doc_id")
        .keep(pieces)
        .join(piece_runs_df, ["doc_id", "start"])
    )
    schema = "home long, doc_id long, start long, end long, text binary"
    return map_text_batches(
        candidates_df, partial(_extract_segments, rule.min_bytes), schema, size=1 << 20
    )


def _minimizer_runs(rule: SubstringDedupConfig, pieces: pa.RecordBatch) -> ColumnBatch:
    """Return each run of consecutive windows with the same minimizer, and how many of its occurrences they select."""
    data, row_offsets = flatten_bytes(pieces["text"])
    words = sliding_uint64(data)
    change_points, minimizer_positions = _select_minimizers(
        words, len(data) - rule.min_bytes + 1, rule
    )
    starts = np.sort(np.concatenate([change_points, row_offsets[:-1]]))
    rows = np.searchsorted(row_offsets[:-1], starts, "right") - 1
    windows = (
        np.minimum(
            np.append(starts[1:], len(data)), row_offsets[rows + 1] - rule.min_bytes + 1
        )
        - starts
    )
    starts = starts[windows > 0]
    rows = rows[windows > 0]
    windows = windows[windows > 0]

    selected_positions = minimizer_positions[
        np.searchsorted(change_points, starts, "right") - 1
    ]
    hashes = np.zeros(len(selected_positions), np.uint64)
    for offset in _word_offsets(rule.anchor_bytes):
        hashes = mix64(hashes ^ words[selected_positions + offset])
    run_starts = np.flatnonzero(is_run_start(rows, hashes))
    return {
        "anchor": hashes[run_starts].view(np.int64),
        "doc_id": pieces["doc_id"].take(rows[run_starts]),
        "start": pieces["start"].take(rows[run_starts]),
        "offset": (starts - row_offsets[rows])[run_starts],
        "windows": np.add.reduceat(windows, run_starts),
        "occurrences": np.diff(run_starts, append=len(starts)),
    }


def _select_minimizers(
    words: np.ndarray, windows: int, rule: SubstringDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices at which the minimizer position changes, and the new position at each."""
    num_candidates = rule.min_bytes - rule.anchor_bytes + 1
    positions = np.empty(max(windows, 0), np.uint32)
    for batch_start in range(0, windows, _HASH_BATCH_SIZE):
        count = min(_HASH_BATCH_SIZE, windows - batch_start) + num_candidates - 1
        block = words[batch_start : batch_start + count + rule.anchor_bytes].copy()
        hashes = np.zeros(count, np.uint64)
        for offset in _word_offsets(rule.anchor_bytes):
            hashes ^= block[offset : offset + count]
            hashes *= GOLDEN_RATIO_64
        # Store the position in the low 32 bits so that hash ties resolve to the leftmost candidate.
        hashes = hashes >> 32 << 32 | np.arange(
            batch_start, batch_start + count, dtype=np.uint64
        )
        covered = 1
        while step := min(covered, num_candidates - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        positions[batch_start : batch_start + len(hashes)] = hashes.astype(np.uint32)
    change_points = np.flatnonzero(is_run_start(positions))
    return change_points, positions[change_points].astype(np.int64)


def _word_offsets(size: int) -> list[int]:
    return [*range(0, size - 8, 8), size - 8]


def _extract_segments(min_bytes: int, pieces: pa.RecordBatch) -> ColumnBatch:
    """Merge adjacent runs with the same shard key and extract segments of at most MAX_SEGMENT_WINDOWS windows."""
    data, row_offsets = flatten_bytes(pieces["text"])
    rows = offsets_to_row_indices(
        lengths_to_offsets(pieces["runs"].value_lengths().to_numpy())
    )
    offsets, windows, shard_keys = (
        field.to_numpy() for field in pieces["runs"].flatten().flatten()
    )
    run_starts = np.flatnonzero(
        is_run_start(rows, shard_keys, offsets - lengths_to_offsets(windows)[:-1])
    )
    rows, offsets, shard_keys = (
        rows[run_starts],
        offsets[run_starts],
        shard_keys[run_starts],
    )
    ends = np.minimum(
        offsets + np.add.reduceat(windows, run_starts),
        np.diff(row_offsets)[rows] - min_bytes + 1,
    )

    segment_counts = np.maximum(-((offsets - ends) // MAX_SEGMENT_WINDOWS), 0)
    rows, offsets, shard_keys, ends = (
        np.repeat(column, segment_counts)
        for column in (rows, offsets, shard_keys, ends)
    )
    offsets = offsets + concat_ranges(0, segment_counts) * MAX_SEGMENT_WINDOWS
    sizes = np.minimum(ends - offsets, MAX_SEGMENT_WINDOWS) + min_bytes - 1
    starts = pieces["start"].to_numpy()[rows] + offsets
    return {
        "home": shard_keys,
        "doc_id": pieces["doc_id"].take(rows),
        "start": starts,
        "end": starts + sizes,
        "text": [
            data[pos : pos + size].tobytes()
            for pos, size in zip(row_offsets[rows] + offsets, sizes, strict=True)
        ],
    }


def _find_duplicates_in_shard(min_bytes: int, stretches: pa.RecordBatch) -> ColumnBatch:
    """Return the duplicate spans within one shard.

    Suffixes that start with the same window are adjacent in the suffix array. All but the earliest are duplicates.
    """
    stretches = stretches.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, row_offsets = flatten_bytes(stretches["text"])
    suffix_order = suffix_array(data)
    group_ids = np.cumsum(
        permuted_lcp_array(data, suffix_order)[suffix_order] < min_bytes
    )
    rows = offsets_to_row_indices(row_offsets)
    is_full_window = (np.arange(len(data)) + min_bytes <= row_offsets[rows + 1])[
        suffix_order
    ]
    suffix_order = suffix_order[is_full_window]
    run_starts = np.flatnonzero(is_run_start(group_ids[is_full_window]))
    earliest = np.arange(len(data))
    earliest[suffix_order] = np.repeat(
        np.minimum.reduceat(suffix_order, run_starts),
        np.diff(run_starts, append=len(suffix_order)),
    )

    doc_ids = stretches["doc_id"].to_numpy()[rows]
    positions = concat_ranges(stretches["start"].to_numpy(), np.diff(row_offsets))
    duplicates = np.flatnonzero(
        (doc_ids > doc_ids[earliest]) | (positions > positions[earliest])
    )
    run_starts = np.flatnonzero(is_run_start(duplicates - np.arange(len(duplicates))))
    starts = positions[duplicates[run_starts]]
    ends = starts + np.diff(run_starts, append=len(duplicates)) + min_bytes - 1
    return {"doc_id": doc_ids[duplicates[run_starts]], "start": starts, "end": ends}


def _remove_spans(docs: pa.RecordBatch) -> ColumnBatch:
    data, row_offsets = flatten_bytes(docs["text"])
    rows = offsets_to_row_indices(
        lengths_to_offsets(docs["spans"].value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        np.minimum(row_offsets[rows] + field.to_numpy(), row_offsets[rows + 1])
        for field in docs["spans"].flatten().flatten()
    )
    rows, starts, ends = rows[starts < ends], starts[starts < ends], ends[starts < ends]
    run_starts = np.flatnonzero(
        is_run_start(rows) | (starts > np.roll(np.maximum.accumulate(ends), 1))
    )
    rows, starts, ends = (
        rows[run_starts],
        starts[run_starts],
        np.maximum.reduceat(ends, run_starts),
    )

    part_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    span_offsets = np.searchsorted(rows, np.arange(len(row_offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets[rows], ends - row_offsets[rows]], ["start", "end"]
    )
    keep_mask = np.repeat(np.arange(len(part_lengths)) % 2 == 0, part_lengths)
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": np.diff(row_offsets),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": to_binary_array(
            data[keep_mask],
            row_offsets - lengths_to_offsets(ends - starts)[span_offsets],
        ),
    }
