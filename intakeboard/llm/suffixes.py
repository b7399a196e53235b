"""Build a shard's suffix array with SA-IS (Nong, Zhang and Chan, 2009) and its longest common prefix (LCP) array."""

from __future__ import annotations

import numpy as np

from intakeboard.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    concat_ranges,
    row_sums,
)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order of the suffixes."""
    return _sais(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def permuted_lcp_array(data: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and that suffix's predecessor in `suffix_order`.

    A value is reducible if the suffix and its predecessor are the previous position's pair with their common first
    byte removed; it is then the previous value minus one. Only irreducible values are computed by direct comparison
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_order[1:]] = suffix_order[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )

    words = sliding_uint64(data)
    match_ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(~is_reducible)
    matched_bytes = 0
    while len(starts):
        max_lcp = size - np.maximum(starts, predecessors[starts])
        diff_bits = (
            words[starts + matched_bytes] ^ words[predecessors[starts] + matched_bytes]
        )
        word_lcp = np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64) // 8
        match_ends[starts] = starts + np.minimum(matched_bytes + word_lcp, max_lcp)
        matched_bytes += 8
        starts = starts[(diff_bits == 0) & (matched_bytes < max_lcp)]
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sais(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of `text`, which must end with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_starts = np.flatnonzero(is_lms)

    # Inducing from leftmost S-type (LMS) positions sorted by their first symbol sorts the LMS substrings.
    order = _induced_sort(
        text, is_s_type, lms_starts[np.argsort(text[lms_starts], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms) - 1)[order.compress(is_lms.take(order))]
    ranks = np.empty(len(lms_starts), np.int64)
    ranks[lms_order] = _rank_lms_substrings(
        text,
        lms_starts[lms_order],
        np.diff(lms_starts, append=lms_starts[-1])[lms_order] + 1,
    )
    if ranks.max() < len(ranks) - 1:
        lms_order = _sais(ranks.astype(np.min_scalar_type(ranks.max())))
    return _induced_sort(text, is_s_type, lms_starts[lms_order])


def _rank_lms_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each sorted LMS substring. Equal substrings share a rank."""
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    length_ties = np.flatnonzero(~is_new_rank)[1:]
    mismatches = (
        text[concat_ranges(starts[length_ties], lengths[length_ties])]
        != text[concat_ranges(starts[length_ties - 1], lengths[length_ties])]
    )
    is_new_rank[length_ties] = (
        row_sums(mismatches, lengths_to_offsets(lengths[length_ties])) > 0
    )
    return np.cumsum(is_new_rank)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the LMS seeds: L-type in a forward pass, then S-type in a backward pass."""
    ascending = _sweep(text, seeds, ~is_s_type)
    descending = _sweep(
        text.max() - text,
        ascending.compress(~is_s_type.take(ascending))[::-1],
        is_s_type & (text > 0),
    )
    return np.append(len(text) - 1, descending[::-1])


def _sweep(
    text: np.ndarray, seeds: np.ndarray, should_induce: np.ndarray
) -> np.ndarray:
    """Run one induction pass and return the sorted seeds merged with the suffixes selected by `should_induce`.

    Induced suffixes precede the seeds in each symbol's bucket. Scanning a suffix places the one that starts a position
    earlier, if selected, at the head of its bucket. All entries before the first empty slot are final, so they are
    scanned in one vectorized step.
    """
    symbols = text.take(seeds).astype(np.intp)
    induced_counts = np.bincount(
        text.compress(should_induce), minlength=int(text.max()) + 1
    )
    bucket_heads = lengths_to_offsets(
        induced_counts + np.bincount(symbols, minlength=len(induced_counts))
    )
    order = np.empty(bucket_heads[-1], np.int64)
    filled_buffer = bytearray(len(order) + 1)
    is_filled = np.frombuffer(filled_buffer, bool)
    slots = np.cumsum(induced_counts)[symbols] + np.arange(len(seeds))
    order[slots], is_filled[slots] = seeds, True

    cursor = 0
    while cursor < len(order):
        next_empty = filled_buffer.find(0, cursor)
        induced = order[cursor:next_empty] - 1
        induced = induced.compress(should_induce.take(induced))
        symbols = text.take(induced)
        symbol_order = symbols.argsort(kind="stable")
        symbols = symbols.take(symbol_order).astype(np.intp)
        slots = (
            bucket_heads.take(symbols)
            + np.arange(len(induced))
            - symbols.searchsorted(symbols)
        )
        order[slots], is_filled[slots], bucket_heads[symbols] = (
            induced.take(symbol_order),
            True,
            slots + 1,
        )
        cursor = next_empty
    return order
