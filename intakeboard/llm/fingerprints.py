"""Text fingerprints based on content-defined chunking, used to measure how much of one text another contains.

Chunk boundaries come from a gear hash of the last 32 bytes, so an edit only changes the surrounding chunks, however far
it shifts the remaining text. The boundary condition is stricter below the target size and looser above it, which
narrows the chunk size distribution (normalised chunking, Xia et al., 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from intakeboard.llm.arrays import flatten_bytes, mix64
from intakeboard.llm.corpus import apply_text_udf, select_texts

LENGTH_BITS = 12
LENGTH_MASK = (1 << LENGTH_BITS) - 1
NORMALIZATION_LEVEL = 4
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum, target and maximum chunk sizes in bytes. Only the last chunk of a text may be shorter than `least`."""

    least: int = 16
    normal: int = 48
    most: int = 192

    def __post_init__(self) -> None:
        if not 1 <= self.least <= self.normal <= self.most <= LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must rise from at least 1 to at most {LENGTH_MASK}"
            )


def fingerprint(text: Column | str, sizes: ChunkSizes = ChunkSizes()) -> Column:
    """Return a sorted array of the distinct chunk hashes of a text's UTF-8 bytes. It is empty for null or empty text.

    Each hash is a 64-bit integer: a digest with the chunk length packed into the lowest LENGTH_BITS bits.
    """
    return apply_text_udf(partial(_compute_fingerprints, sizes), "array<long>", text)


def fingerprint_documents(
    docs: DataFrame, sizes: ChunkSizes = ChunkSizes()
) -> DataFrame:
    """Compute the `fingerprint` of each document. Rows with a null id are dropped; duplicate rows are preserved."""
    return select_texts(docs).select(
        "doc_id", fingerprint("text", sizes).alias("fingerprint")
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """Return the fraction of fingerprint `part` contained in `whole`, weighted by chunk length.

    An empty `part` scores 1 if `whole` is also empty, and 0 otherwise.
    """
    overlap_ratio = try_divide(
        _total_chunk_length(array_intersect(part, whole)), _total_chunk_length(part)
    )
    return coalesce(overlap_ratio, (size(whole) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return lower(
        array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")
    )


def _total_chunk_length(chunks: Column | str) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(LENGTH_MASK),
    )


def _compute_fingerprints(sizes: ChunkSizes, texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    fingerprints = []
    for start, end in pairwise(offsets.tolist()):
        hashes = {
            xxh3_64_intdigest(chunk) & ~LENGTH_MASK | len(chunk)
            for chunk in _iter_chunks(data[start:end], sizes)
        }
        fingerprints.append(
            np.sort(np.fromiter(hashes, np.uint64, len(hashes)).view(np.int64))
        )
    return pa.array(fingerprints, pa.list_(pa.int64()))


def _iter_chunks(data: np.ndarray, sizes: ChunkSizes) -> Iterator[bytes]:
    # Vectorized gear hash: five doubling steps equal the 32-bit per-byte update `hash = 2 * hash + GEAR_TABLE[byte]`.
    hashes = GEAR_TABLE[data]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    threshold = (1 << 32) // sizes.normal
    strict_mask = (hashes < threshold // NORMALIZATION_LEVEL).tobytes()
    loose_mask = (hashes < threshold * NORMALIZATION_LEVEL).tobytes()

    content, start = data.tobytes(), 0
    while start < len(content):
        end = (
            strict_mask.find(1, start + sizes.least - 1, start + sizes.normal) + 1
            or loose_mask.find(1, start + sizes.normal, start + sizes.most) + 1
            or start + sizes.most
        )
        yield content[start:end]
        start = end
