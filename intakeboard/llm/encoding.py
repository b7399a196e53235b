"""Encode texts as token ids using a pretrained tokenizer from the `tokenizers` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from copy import deepcopy
from functools import cached_property
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from intakeboard.llm.arrays import lengths_to_offsets
from intakeboard.llm.words import split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
# Each batch scans the entire word cache, so encoding uses larger batches than other operations.
ENCODING_BATCH_BYTES = 8 << 20
MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_TEXT, _TEXTS_PER_CALL = 24, 4
_PUNCTUATION = '!"#$%&()*+,./:;?-'
_LATIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_WHITESPACE_PROBE = " th e\tre\n\nA's 1 2\r\n. .\v\u0301\f'  s "
_NORMALIZATION_PROBE = " ".join(
    f"{code:c}he{code:c}{mark}"
    for code in range(65, 256)
    for mark in [*_PUNCTUATION, "?!"]
)


class CachingEncoder:
    """Encoder with a word cache. Its ids match the tokenizer's output without special tokens, truncation or padding.

    The library encodes only about 1 MB/s. If the tokenizer splits on whitespace and discards it, a text's ids are the
    concatenated ids of its words, so only cache misses need to be tokenized. If it is also case-insensitive and splits
    off punctuation, "Word," is cached as "word" and ",". Both properties are detected by encoding probe strings.
    """

    def __init__(
        self, tokenizer_file: str | Path, remembered_bytes: int = MAX_CACHE_BYTES
    ):
        self.tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.splits_at_spaces = self._keeps_ids(_WHITESPACE_PROBE, _identity)
        self._respell = (
            _normalize_latin_words
            if self._keeps_ids(_NORMALIZATION_PROBE, _normalize_latin_words)
            else _identity
        )
        self._remembered_bytes = remembered_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.splits_at_spaces:
            return _encode_with_tokenizer(self.tokenizer, texts.to_pylist())
        words = split_words(texts)
        pieces = split_words(self._respell(words.distinct.cast(pa.string())))
        cache_indices = self._learn(pieces.distinct)
        return words.expanded(
            *pieces._replace(codes=cache_indices[pieces.codes]).expanded(
                self._ids, self._bounds
            )
        )

    def encode_documents(
        self, texts: pa.Array, eos_token_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append `eos_token_id` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], eos_token_id), offsets + np.arange(
            len(offsets)
        )

    def _keeps_ids(self, probe: str, normalize: Callable[[pa.Array], pa.Array]) -> bool:
        text = " ".join([probe, *self.added_tokens])
        words = split_words(pa.array([text])).rewritten(normalize)
        encoded_by_word = _encode_with_tokenizer(
            self.tokenizer, words.distinct.take(words.codes).to_pylist()
        )
        return np.array_equal(
            encoded_by_word[0], _encode_with_tokenizer(self.tokenizer, [text])[0]
        )

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.empty(0, np.int32),
            lengths_to_offsets([]),
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses."""
        if self._words.nbytes > self._remembered_bytes:
            self._forget()
        hits = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null()] = pc.indices_nonzero(hits.is_valid())
        skips_preprocessing = (
            np.asarray(pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)))
            & self._passes_bare_words
        )
        for tokenizer, mask in zip(
            self._line_tokenizers,
            (~skips_preprocessing, skips_preprocessing),
            strict=True,
        ):
            misses = np.flatnonzero((cache_indices < 0) & mask)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._remember(words.take(misses), tokenizer)
        return cache_indices

    def _remember(self, words: pa.Array, tokenizer: Tokenizer) -> None:
        new_words = words.to_numpy(zero_copy_only=False).tolist()
        texts = [
            "\n".join([*new_words[i : i + _WORDS_PER_TEXT], ""])
            for i in range(0, len(new_words), _WORDS_PER_TEXT)
        ]
        ids, _ = _encode_with_tokenizer(tokenizer, texts)
        newline_indices = np.flatnonzero(ids == tokenizer.token_to_id("\n"))
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.append(
            self._bounds,
            len(self._ids) + newline_indices - np.arange(len(newline_indices)),
        )
        self._ids = np.append(self._ids, np.delete(ids, newline_indices))

    @cached_property
    def _line_tokenizers(self) -> tuple[Tokenizer, Tokenizer]:
        """The full and model-only tokenizers, each with a newline token so that one call can encode many words."""
        full_tokenizer = deepcopy(self.tokenizer)
        line_tokenizers = full_tokenizer, Tokenizer(full_tokenizer.model)
        for tokenizer in line_tokenizers:
            tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        return line_tokenizers

    @cached_property
    def _passes_bare_words(self) -> bool:
        """Whether words made of a-z reach the model unchanged and can skip normalization and pre-tokenization."""
        words = [
            ascii_lowercase,
            *ascii_lowercase,
            *filter(str.isalpha, self.added_tokens),
        ]
        return np.array_equal(
            *(
                _encode_with_tokenizer(tokenizer, words)[0]
                for tokenizer in self._line_tokenizers
            )
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Broadcast[CachingEncoder]:
    """Broadcast an encoder so that each Python worker reuses a single copy while it runs the job.

    The tokenizer file is only needed on the driver. It defaults to DEFAULT_VOCABULARY in the TOKENIZER_DIR directory.
    """
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(CachingEncoder(path))


def _identity(words: pa.Array) -> pa.Array:
    return words


def _normalize_latin_words(words: pa.Array) -> pa.Array:
    """Lowercase words made of Latin letters and insert a space before any trailing punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), f"[{_PUNCTUATION}]+$", r" \0"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _LATIN_WORD_PATTERN), normalized, words
    )


def _encode_with_tokenizer(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = array("i"), []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        ):
            ids.fromlist(encoding.ids)
            lengths.append(len(encoding))
    return np.asarray(ids), lengths_to_offsets(lengths)


# Spark already runs one task per core, so disable the library's own multithreading.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
