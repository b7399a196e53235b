"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute a fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) per document and split it into LSH bands.
2. Deduplicate identical texts, keeping the lowest id.
3. The lowest id in each LSH bucket is its hub. A hub's candidate group is the union of all buckets with that hub.
4. Partition each candidate group into tiles of bounded size. Each tile compares full shingle sets and returns a
   spanning forest.
5. If a group spans several tiles, compare its unmatched members (those still outside its largest connected component)
   with all other members, tile by tile. If many are unmatched, first prune the members that have too many exclusive
   shingles to reach the similarity threshold with any other component.

The cost is therefore linear both for a huge group of duplicates, which has no unmatched members, and for documents that
only share boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from intakeboard.llm.arrays import (
    lengths_to_offsets,
    mix64,
    is_run_start,
    offsets_to_row_indices,
    rolling_hashes,
)
from intakeboard.llm.corpus import (
    ColumnBatch,
    map_groups,
    map_text_batches,
    select_texts,
)
from intakeboard.llm.words import (
    TokenizedTexts,
    factorize_windows,
    split_words,
    window_starts,
    hash_words,
)
from intakeboard.operators.graphs import connected_components
from intakeboard.operators.joins import lookup_join
from intakeboard.sources.folders import materialize
from intakeboard.sources.id_sets import IdSet

EMPTY_BIN = np.iinfo(np.uint64).max
# Counting a group's shingles shuffles about as much data as comparing it with this many blocks of unmatched members.
COUNTING_COST_IN_BLOCKS = 8
_MAX_MATRIX_CELLS = 1 << 22
_EDGE_SCHEMA = "low long, high long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block size limits for near-duplicate detection.

    With the default bands, a pair exactly at the threshold shares no band with a probability of about 5e-6.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_bins: int = 4
    block_docs: int = 256
    block_shingles: int = 500_000
    block_links: int = 500_000


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the lowest id in the connected component) and `kept` for each document.

    Texts are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. Null texts and texts without words have no shingles and never match. Rows with a null id are
    dropped. Rows with the same id are merged into one document with their maximum shingle count and lowest component.
    """
    texts = select_texts(docs)
    schema = "doc_id long, digest string, n_shingles long, bands array<long>"
    sketches = materialize(
        map_text_batches(
            texts.withColumn("digest", sha2("text", 256)),
            partial(_compute_lsh_bands, rule),
            schema,
        )
    )
    unique_docs = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), any_value("bands").alias("bands"))
    )
    members = materialize(_candidate_groups(unique_docs))
    members = materialize(
        lookup_join(members, _block_counts(members, rule, "blocks"), "hub")
    )
    texts = materialize(IdSet(members, "doc_id").keep(texts))

    nodes = unique_docs.select("digest", col("doc_id").alias("node"))
    roots = _roots(_build_hub_tiles(members), texts, rule)
    nodes = _relabel_nodes(roots, nodes)
    multi_block_members = members.filter(col("blocks") > 1).withColumn(
        "node", col("doc_id")
    )
    if not multi_block_members.isEmpty():
        flagged_members = _flag_unmatched_members(
            materialize(_relabel_nodes(roots, multi_block_members.drop("blocks"))),
            texts,
            rule,
        )
        nodes = _relabel_nodes(
            _roots(_build_unmatched_tiles(flagged_members, rule), texts, rule), nodes
        )

    return (
        lookup_join(sketches.drop("bands"), nodes, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce("node", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the lowest id in each near-duplicate group, with all columns. Rows with a null id are dropped.

    Only rows with a duplicate id are sorted for deduplication. All other rows just pass through a filter.
    """
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )
    retained_ids = find_near_duplicate_groups(docs, rule).filter("kept")
    retained_ids = materialize(
        rows.groupBy("doc_id").count().join(retained_ids, "doc_id", "left_semi")
    )
    unique_rows, duplicate_rows = (
        IdSet(retained_ids.filter(condition), "doc_id").keep(rows)
        for condition in ("count = 1", "count > 1")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["doc_id"])).select("row.*")


def similarity_sketches(
    elements: np.ndarray, rows: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Compute one sketch per row, given the 64-bit elements of all sets and the row index of each element.

    In each of the first `n_bins` rounds, every element is hashed to a random bin, and each bin keeps the minimum hash
    from the earliest round. Each later round assigns all elements to one specific bin, so a non-empty set ends up with
    no empty bins. A set exits early once all its bins are filled, which takes a single round for a long document. The
    probability that two sketches agree in a bin equals the Jaccard similarity of the sets, and the number of agreeing
    bins satisfies Chernoff bounds.
    """
    sketches = np.full((n_rows, n_bins), EMPTY_BIN, np.uint64)
    has_empty_bins = np.ones(n_rows, bool)
    for round_index, seed in enumerate(mix64(np.arange(2 * n_bins, dtype=np.uint64))):
        if not len(rows):
            break
        hashes = mix64(elements ^ seed)
        bin_indices = (
            ((hashes & 0xFFFF) * n_bins >> 16).view(np.int64)
            if round_index < n_bins
            else round_index - n_bins
        )
        np.minimum.at(
            sketches.reshape(-1),
            rows * n_bins + bin_indices,
            hashes >> 16 | round_index << 48,
        )
        has_empty_bins[has_empty_bins] = (sketches[has_empty_bins] == EMPTY_BIN).any(
            axis=1
        )
        is_active = has_empty_bins[rows]
        elements = elements[is_active]
        rows = rows[is_active]
    return sketches


def _split_and_pad_words(texts: pa.Array, width: int) -> TokenizedTexts:
    """Split texts into words, padding non-empty texts that are shorter than one shingle with empty strings."""
    distinct, codes, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    codes = np.insert(codes, np.repeat(offsets[1:], padding), len(distinct))
    return TokenizedTexts(
        pa.concat_arrays([distinct, pa.array([""], distinct.type)]),
        codes,
        lengths_to_offsets(word_counts + padding),
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and the row index of each hash."""
    words = _split_and_pad_words(texts, width)
    starts, offsets = window_starts(words.bounds, width)
    shingles = rolling_hashes(hash_words(words.distinct)[words.codes], width)[starts]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    row_indices = offsets_to_row_indices(offsets)
    is_first = is_run_start(row_indices, shingles)
    return shingles[is_first], row_indices[is_first]


def _compute_lsh_bands(rule: SimilarityConfig, docs: pa.RecordBatch) -> ColumnBatch:
    shingles, row_indices = _hash_shingles(docs["text"], rule.shingle_words)
    n_bins = rule.bands * rule.band_bins
    sketches = similarity_sketches(shingles, row_indices, len(docs), n_bins)
    bands = (
        mix64(mix64(sketches) + np.arange(n_bins, dtype=np.uint64))
        .reshape(-1, rule.band_bins)
        .sum(axis=1)
    )
    return {
        "doc_id": docs["doc_id"],
        "digest": docs["digest"],
        "n_shingles": np.bincount(row_indices, minlength=len(docs)),
        "bands": pa.FixedSizeListArray.from_arrays(bands.view(np.int64), rule.bands),
    }


def _candidate_groups(unique_docs: DataFrame) -> DataFrame:
    doc_bands = unique_docs.select(
        "doc_id", "n_shingles", explode("bands").alias("band")
    )
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("hub"), count("*").alias("docs")
    )
    return (
        lookup_join(doc_bands, buckets.filter(col("docs") > 1), "band")
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )


def _block_counts(
    members: DataFrame, rule: SimilarityConfig, output_col: str
) -> DataFrame:
    required_blocks = ceil(
        greatest(
            count("*") / rule.block_docs, F.sum("n_shingles") / rule.block_shingles
        )
    )
    return members.groupBy("hub").agg(
        least(required_blocks, count("*")).alias(output_col)
    )


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("hub", "doc_id"), block_count_col)


def _explode_blocks(block_count_col: str) -> Column:
    return explode(sequence(lit(0), col(block_count_col) - 1))


def _assign_to_tiles(
    members: DataFrame, tile_row: Column, tile_column: Column
) -> DataFrame:
    return members.select(
        "hub", tile_row.alias("row"), tile_column.alias("column"), "doc_id", "node"
    )


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the hub into every tile of its group."""
    members = members.withColumn("node", col("doc_id"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("doc_id") == col("hub"), all_blocks).otherwise(
        array(_assign_block("blocks"))
    )
    return _assign_to_tiles(members, lit(0), explode(blocks))


def _flag_unmatched_members(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the members that may match another component, flagging those outside the largest one as `is_stray`."""
    component_sizes = members.groupBy("hub", "node").count()
    largest_components = component_sizes.groupBy("hub").agg(
        max_by("node", struct("count", "node")).alias("largest")
    )
    members = materialize(
        lookup_join(members, largest_components, "hub").withColumn(
            "is_stray", col("node") != col("largest")
        )
    )
    groups_to_prune = _block_counts(members.filter("is_stray"), rule, "blocks").filter(
        col("blocks") > COUNTING_COST_IN_BLOCKS
    )
    if groups_to_prune.isEmpty():
        return members
    prunable = _find_prunable_members(
        materialize(lookup_join(members, groups_to_prune, "hub", "left_semi")),
        texts,
        rule,
    )
    return materialize(members.join(prunable, ["hub", "doc_id"], "left_anti"))


def _find_prunable_members(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the members that cannot reach the similarity threshold with any other component in their group.

    A shingle exclusive to one component adds to the union of a cross-component pair but never to its intersection,
    which gives an upper bound on the Jaccard similarity.
    """

    def explode_shingles(docs: pa.RecordBatch) -> ColumnBatch:
        shingles, row_indices = _hash_shingles(docs["text"], rule.shingle_words)
        return {
            "doc_id": docs["doc_id"].take(row_indices),
            "node": docs["node"].take(row_indices),
            "shingle": shingles.view("i8"),
        }

    docs = (
        members.select("doc_id", "node")
        .join(texts, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    doc_shingles = map_text_batches(
        docs, explode_shingles, "doc_id long, node long, shingle long"
    )
    exclusive_shingles = (
        doc_shingles.groupBy("shingle")
        .agg((F.min("node") == F.max("node")).alias("is_own"))
        .filter("is_own")
    )
    exclusive_counts = (
        lookup_join(doc_shingles, exclusive_shingles, "shingle")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    member_stats = materialize(
        members.join(exclusive_counts, "doc_id", "left").fillna({"own": 0})
    )
    min_exclusive_counts = member_stats.groupBy("hub").agg(
        F.min("own").alias("fewest_own")
    )
    max_intersection = col("n_shingles") - col("own")
    min_union = col("n_shingles") + col("fewest_own")
    return lookup_join(member_stats, min_exclusive_counts, "hub").filter(
        100 * max_intersection < rule.min_percent * min_union
    )


def _build_unmatched_tiles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each block of unmatched members with every block of their candidate group."""
    unmatched_block_counts = _block_counts(
        members.filter("is_stray"), rule, "stray_blocks"
    )
    members = lookup_join(
        members,
        _block_counts(members, rule, "blocks").join(unmatched_block_counts, "hub"),
        "hub",
    )
    unmatched = _assign_to_tiles(
        members.filter("is_stray"),
        _assign_block("stray_blocks"),
        _explode_blocks("blocks"),
    )
    return unmatched.union(
        _assign_to_tiles(
            members, _explode_blocks("stray_blocks"), _assign_block("blocks")
        )
    )


def _roots(seats: DataFrame, texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compare documents within each tile and return the component `root` of every `node` connected to a lower id."""
    tile_docs = lookup_join(seats, texts, "doc_id")
    edges = materialize(
        map_groups(
            tile_docs,
            ["hub", "row", "column"],
            partial(_spanning_edges, rule),
            _EDGE_SCHEMA,
        )
    )
    # Contract each block of edges into star graphs first, so that connected components needs far fewer iterations.
    edge_blocks = edges.coalesce(max(math.ceil(edges.count() / rule.block_links), 1))
    return connected_components(
        materialize(
            edge_blocks.mapInArrow(
                partial(_contract_edges, rule.block_links), _EDGE_SCHEMA
            )
        )
    )


def _relabel_nodes(roots: DataFrame, rows: DataFrame) -> DataFrame:
    return (
        lookup_join(rows, roots, "node", "left")
        .withColumn("node", coalesce("root", "node"))
        .drop("root")
    )


def _spanning_edges(rule: SimilarityConfig, tile: pa.RecordBatch) -> pa.Table:
    intersections = _shingle_intersection_sizes(tile["text"], rule.shingle_words)
    set_sizes = intersections.diagonal()
    is_similar = (intersections > 0) & (
        100 * intersections
        >= rule.min_percent * (set_sizes[:, None] + set_sizes - intersections)
    )
    return _to_star_edges(tile["node"].to_numpy()[np.argwhere(np.triu(is_similar, 1))])


def _contract_edges(
    most: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = empty_edges = np.empty((0, 2), np.int64)
    for batch in batches:
        edges = np.concatenate([edges, np.column_stack(batch.columns)])
        if len(edges) >= most:
            yield from _to_star_edges(edges).to_batches()
            edges = empty_edges
    yield from _to_star_edges(edges).to_batches()


def _to_star_edges(edges: np.ndarray) -> pa.Table:
    """Convert an edge list into star graphs, with an edge from the lowest id in each component to every other id."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.table({"low": ids[roots], "high": ids}).filter(ids[roots] != ids)


def _shingle_intersection_sizes(texts: pa.Array, width: int) -> np.ndarray:
    """Return the exact pairwise intersection sizes of the shingle sets, comparing words rather than hashes."""
    n_docs = len(texts)
    words = _split_and_pad_words(texts, width)
    starts, offsets = window_starts(words.bounds, width)
    shingle_row_keys = np.sort(
        factorize_windows(words.codes, starts, width)[1].astype(np.int64) * n_docs
        + offsets_to_row_indices(offsets)
    )
    shingles, row_indices = np.divmod(
        shingle_row_keys[is_run_start(shingle_row_keys)], n_docs
    )
    set_sizes = np.bincount(row_indices, minlength=n_docs)

    is_shared = np.bincount(shingles)[shingles] > 1
    shingles = np.cumsum(is_run_start(shingles[is_shared])) - 1
    row_indices = row_indices[is_shared]
    intersections = np.zeros((n_docs, n_docs), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // n_docs, 1)
    n_shared = shingles.max(initial=-1) + 1
    for start in range(0, n_shared, chunk_size):
        chunk = slice(*np.searchsorted(shingles, [start, start + chunk_size]))
        incidence = np.zeros((n_docs, min(chunk_size, n_shared - start)), np.float32)
        incidence[row_indices[chunk], shingles[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, set_sizes)
    return intersections
