"""Tests for word splitting and text encoding within a Spark task."""

from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from intakeboard.llm.arrays import flatten_bytes
from intakeboard.llm.corpus import iter_batch_slices
from intakeboard.llm.encoding import CachingEncoder, broadcast_encoder
from intakeboard.llm.words import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS

TEXT_PART_STRATEGY = st.one_of(
    st.sampled_from([*EDGE_CASE_TEXTS[1:], " ", "\n"]), st.text(max_size=4)
)
TEXTS_STRATEGY = st.lists(
    st.lists(TEXT_PART_STRATEGY, max_size=8).map("".join), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
def test_splits_sliced_array_on_ascii_whitespace(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    words = split_words(sliced)
    actual = [
        words.distinct.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.bounds)
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    data, offsets = flatten_bytes(sliced)
    assert [
        data[start:end].tobytes().decode() for start, end in pairwise(offsets)
    ] == texts


def test_batch_slices_cover_all_texts_and_end_after_oversized_text():
    texts = pa.array(["ab", None, "c" * 50, "d", "", "efgh" * 3, "i"])
    assert [
        (batch.start, batch.stop) for batch in iter_batch_slices(texts, size=10)
    ] == [(0, 3), (3, 6), (6, 7)]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer_regardless_of_cache_state(
    vocabularies, name, by_word
):
    tokenizer = Tokenizer.from_file(str(vocabularies / name))
    encoder = CachingEncoder(vocabularies / name, remembered_bytes=120)
    assert encoder.splits_at_spaces == by_word

    @given(TEXTS_STRATEGY)
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    check()


def test_missing_tokenizer_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        broadcast_encoder(spark, None)
