"""Dictionary-encode texts by word, so that expensive operations run once per distinct word in a batch."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from intakeboard.llm.arrays import lengths_to_offsets, concat_ranges


class TokenizedTexts(NamedTuple):
    """A batch of dictionary-encoded texts. The words of text i are `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def expanded(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand one list of values per distinct word into one list per text, returned as flat values and offsets."""
        word_values = pa.ListArray.from_arrays(offsets, values).take(self.codes)
        return word_values.values.to_numpy(), word_values.offsets.to_numpy()[
            self.bounds
        ].astype(np.int64)

    def rewritten(self, transform: Callable[[pa.Array], pa.Array]) -> TokenizedTexts:
        """Apply `transform` to each distinct word and split the results on whitespace again."""
        parts = split_words(transform(self.distinct))
        return TokenizedTexts(parts.distinct, *self.expanded(parts.codes, parts.bounds))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: the space and the characters from tab to carriage return."""
    words = pc.ascii_split_whitespace(texts)
    words, offsets = words.flatten(), lengths_to_offsets(
        words.value_lengths().to_numpy()
    )
    is_word = pc.not_equal(words, "")
    empty_indices = pc.indices_nonzero(pc.invert(is_word)).to_numpy().astype(np.int64)
    words = words.filter(is_word) if len(empty_indices) else words
    encoded = pc.dictionary_encode(words)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every sliding window of size `width` within a row, and row offsets into those indices."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def factorize_windows(
    items: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the windows at `starts`, returning a matrix of distinct windows and each window's row index in it."""
    if not len(starts):
        return np.empty((0, width), items.dtype), np.empty(0, np.int32)
    windows = sliding_window_view(items, width)[starts]
    window_bytes = pa.Array.from_buffers(
        pa.binary(width * items.itemsize), len(starts), [None, pa.py_buffer(windows)]
    )
    encoded = pc.dictionary_encode(window_bytes)
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1], items.dtype, len(encoded.dictionary) * width
    )
    return distinct.reshape(-1, width), encoded.indices.to_numpy()
