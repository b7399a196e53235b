"""Benchmark decontamination: detect benchmark items in documents, even if their numbers, names or units were changed.

Texts are split into words, ignoring case and punctuation. Each word n-gram (window) is hashed twice: verbatim, and as
a template in which numbers, names and units are replaced by typed slots. Document and item n-grams are joined on these
hashes. A template match only counts if its slots are filled consistently, meaning that each value in the item maps to
one value in the document and vice versa.

Boilerplate such as "which of the following statements is true of" can occur in many items and many documents. If it is
too short to count as a leak on its own, it is only joined for candidate pairs that already share a rarer n-gram.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from intakeboard.functions.rules import null_to_false
from intakeboard.llm.arrays import mix64, rolling_hashes
from intakeboard.llm.corpus import ColumnBatch, map_text_batches, select_texts
from intakeboard.llm.words import split_words, window_starts, hash_words
from intakeboard.operators.joins import lookup_join
from intakeboard.sources.folders import materialize

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion. UNIT_NOUNS also match with a plural "s".
UNIT_SYMBOLS = """
    mm cm km ft yd inch inches foot feet mg kg lb lbs oz ml ms sec min hr hrs mph kph usd eur percent
""".split()
UNIT_NOUNS = """
    millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram ounce pound ton milliliter liter litre
    cup pint quart gallon second minute hour day week month year cent dollar euro degree
""".split()
# Words that are capitalised because they start a sentence. Any other capitalised word is treated as a name.
SENTENCE_STARTERS = """
    a after all an and as at before but by calculate compute during each every explain find for from given he her his
    how i if in is it its let of on she so solve suppose that the their then there these they this to we what when
    where which while who why with you
""".split()

BLOOM_FILTER_BITS = 21
_UNITS = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]
_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64))


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds. A leak must match `min_words` words of an item, or `min_share` of a shorter item.

    An item shorter than `window_words` must match verbatim and in full, and have at least `min_item_words` words.
    """

    window_words: int = 8
    min_literal_words: int = 3
    min_consistency: float = 0.75
    min_words: int = 13
    min_share: float = 0.7
    min_item_words: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per matching (document, item) pair with `matched_words`, item `coverage` and `changed_slots`.

    `benchmark` must have an integer `item_id` and a `text` column. Null texts and texts with fewer than
    `min_item_words` words never match. Rows with a null id are dropped, and rows with the same id count as one.
    """
    items = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    items = _hash_ngrams(items, rule, range(rule.min_item_words, rule.window_words))
    items = materialize(
        items.filter(col("width") == least("words", lit(rule.window_words)))
    )
    short_widths = (
        items.filter(col("width") < rule.window_words)
        .agg(collect_set("width"))
        .first()[0]
    )
    doc_ngrams = materialize(
        _hash_ngrams(
            select_texts(docs), rule, short_widths, _build_bloom_filter(items)
        ).drop("words", "width")
    )
    item_ngrams = items.toDF(
        "key", "item_id", "item_words", "item_position", "width", "item_slots"
    )
    matched_words = _matches(
        doc_ngrams, materialize(_flag_boilerplate(item_ngrams, rule))
    ).select(
        "doc_id",
        "item_id",
        "item_words",
        "item_position",
        col("slots").isNotNull().alias("by_template"),
        (col("position") - col("item_position")).alias("shift"),
        posexplode(arrays_zip(_coalesce_slots("item_slots"), _coalesce_slots("slots"))),
    )
    slot_pair = when(col("col.slots") != 0, col("col"))
    # Each group aligns an item at a single document offset, so the collected sets are bounded by the item length.
    alignments = matched_words.groupBy(
        "doc_id", "item_id", "item_words", "by_template", "shift"
    ).agg(
        collect_set(col("item_position") + col("pos")).alias("covered"),
        collect_set(slot_pair).alias("fillings"),
    )
    n_distinct_values = least(
        *(
            F.size(array_distinct(f"fillings.{side}"))
            for side in ("item_slots", "slots")
        )
    )
    n_changed_slots = F.size(
        F.filter("fillings", lambda pair: pair["item_slots"] != pair["slots"])
    )
    return (
        alignments.filter(
            n_distinct_values >= rule.min_consistency * F.size("fillings")
        )
        .select(
            "doc_id",
            "item_id",
            "item_words",
            n_changed_slots.alias("changed"),
            "covered",
        )
        .withColumn("covered", explode("covered"))
        .groupBy("doc_id", "item_id")
        .agg(
            count_distinct("covered").alias("matched_words"),
            (count_distinct("covered") / F.max("item_words")).alias("coverage"),
            F.max("changed").cast("long").alias("changed_slots"),
        )
        .filter(
            (col("matched_words") >= rule.min_words)
            | (col("coverage") >= rule.min_share)
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `contaminated`, `n_items` and the `find_leaks` columns of the longest match for each distinct `doc_id`.

    Ties are broken by the lowest item id. Clean documents get a null `item_id` and zeros for the metrics.
    """
    leak_cols = ["item_id", "matched_words", "coverage", "changed_slots"]
    longest_match = min_by(struct(*leak_cols), struct(-col("matched_words"), "item_id"))
    leaks_by_doc = find_leaks(docs, benchmark, rule).groupBy("doc_id")
    leaks = leaks_by_doc.agg(count("*").alias("n_items"), longest_match.alias("leak"))
    flagged = (
        select_texts(docs).select("doc_id").distinct().join(leaks, "doc_id", "left")
    )
    flagged = flagged.select(
        "doc_id", col("leak").isNotNull().alias("contaminated"), "n_items", "leak.*"
    )
    return flagged.fillna(0, ["n_items", *leak_cols[1:]])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows with a contaminated id, keeping all columns. Null ids cannot be checked and are dropped too."""
    leaked_ids = materialize(
        find_leaks(docs, benchmark, rule).select("doc_id").distinct()
    )
    return docs.filter(docs["doc_id"].isNotNull()).join(
        leaked_ids, docs["doc_id"] == leaked_ids["doc_id"], "left_anti"
    )


def _flag_boilerplate(in_items: DataFrame, rule: OverlapConfig) -> DataFrame:
    """Flag each item's most frequent n-grams as `is_stock`, as long as together they cover too few words for a leak."""
    ngrams = lookup_join(
        in_items, in_items.groupBy("key").agg(count("*").alias("uses")), "key"
    )
    word_position = explode(
        sequence("item_position", col("item_position") + col("width") - 1)
    )
    ngrams_by_word = ngrams.withColumn("word", word_position).groupBy("item_id", "word")
    word_stats = ngrams_by_word.agg(
        F.max("uses").alias("uses"), F.min("item_words").alias("item_words")
    )
    required_words = least(
        lit(rule.min_words), ceil(F.round(F.min("item_words") * rule.min_share, 6))
    ).cast("int")
    frequency_cutoff = get(
        sort_array(collect_list("uses"), asc=False), required_words - 1
    )
    ngrams = lookup_join(
        ngrams,
        word_stats.groupBy("item_id").agg(frequency_cutoff.alias("most_uses")),
        "item_id",
    )
    return ngrams.withColumn(
        "is_stock", null_to_false(col("uses") > col("most_uses"))
    ).drop("uses", "most_uses")


def _matches(in_docs: DataFrame, in_items: DataFrame) -> DataFrame:
    """Return all matching n-grams for the (document, item) pairs that share at least one non-boilerplate n-gram."""
    rare_matches = lookup_join(in_docs, in_items.filter(~col("is_stock")), "key")
    boilerplate_candidates = lookup_join(
        rare_matches.select("doc_id", "item_id").distinct(),
        in_items.filter("is_stock"),
        "item_id",
    )
    return rare_matches.unionByName(
        in_docs.join(boilerplate_candidates, ["doc_id", "key"])
    )


def _coalesce_slots(col_name: str) -> Column:
    return coalesce(col_name, array_repeat(lit(0).cast("long"), "width")).alias(
        col_name
    )


def _build_bloom_filter(windows: DataFrame) -> Broadcast[np.ndarray]:
    """Broadcast a fixed-size Bloom filter (two bits per key) that keeps nearly all corpus n-grams out of the shuffle."""
    bit_mask = expr(
        "shiftleft(1L, int(key >> 24 & 63)) | shiftleft(1L, int(key >> 30 & 63))"
    )
    buckets = (
        windows.groupBy(shiftrightunsigned("key", 64 - BLOOM_FILTER_BITS))
        .agg(bit_or(bit_mask))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << BLOOM_FILTER_BITS, np.int64)
    bloom_filter[buckets[0].to_numpy()] = buckets[1].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    buckets = bloom_filter[(keys >> (64 - BLOOM_FILTER_BITS)).view(np.int64)]
    return (buckets >> (keys >> 24 & 63) & buckets >> (keys >> 30 & 63) & 1).astype(
        bool
    )


def _hash_ngrams(
    texts: DataFrame,
    rule: OverlapConfig,
    short_widths: Sequence[int],
    bloom_filter: Broadcast[np.ndarray] | None = None,
) -> DataFrame:
    """Hash the n-grams of each text. For templates, `slots` holds the hash of each slot value and 0 for literal words.

    N-grams with a width in `short_widths` are only hashed verbatim.
    """
    width = rule.window_words

    def hash_batch(batch: pa.RecordBatch) -> ColumnBatch:
        words = split_words(batch["text"]).rewritten(_strip_punctuation)
        lowercased = pc.utf8_lower(words.distinct)
        word_hashes = hash_words(lowercased)[words.codes]
        word_types = _classify_words(words.distinct, lowercased)[words.codes]
        template_hashes = np.where(
            word_types == _LITERAL, word_hashes, _PLACEHOLDER_HASHES[word_types]
        )
        starts_by_size = {
            size: window_starts(words.bounds, size)[0]
            for size in (width, *short_widths)
        }
        variants = []
        for hashes, size in [
            (template_hashes, width),
            *((word_hashes, size) for size in starts_by_size),
        ]:
            keys = rolling_hashes(hashes, size)
            starts = starts_by_size[size]
            starts = (
                starts
                if bloom_filter is None
                else starts[_might_contain(bloom_filter.value, keys)[starts]]
            )
            variants.append((starts, keys[starts], np.full(len(starts), size)))

        starts, keys, widths = map(np.concatenate, zip(*variants, strict=True))
        is_verbatim = np.arange(len(starts)) >= len(variants[0][0])
        word_indices = starts[:, None] + np.arange(width) % widths[:, None]
        is_slot = word_types[word_indices] != _LITERAL
        slot_counts = is_slot.sum(axis=1)
        is_informative = is_verbatim | (
            (slot_counts > 0) & (width - slot_counts >= rule.min_literal_words)
        )
        slots = pa.FixedSizeListArray.from_arrays(
            (word_hashes[word_indices] * is_slot).view(np.int64).ravel(),
            width,
            mask=pa.array(is_verbatim),
        )
        row_indices = np.searchsorted(words.bounds, starts[is_informative], "right") - 1
        return {
            "key": keys[is_informative].view(np.int64),
            "doc_id": batch["doc_id"].take(row_indices),
            "words": np.diff(words.bounds)[row_indices],
            "position": starts[is_informative] - words.bounds[row_indices],
            "width": widths[is_informative],
            "slots": slots.filter(is_informative),
        }

    schema = (
        "key long, doc_id long, words int, position int, width int, slots array<long>"
    )
    return map_text_batches(texts, hash_batch, schema)


def _strip_punctuation(words: pa.Array) -> pa.Array:
    """Replace punctuation with spaces. Each number becomes one token, as does each Chinese or Japanese character."""
    words = pc.replace_substring_regex(words, r"(\d)[.,](\d)", r"\1\2")
    words = pc.replace_substring_regex(words, r"[^\pL\pM\pN]+", " ")
    return pc.replace_substring_regex(
        words, r"\pN+|[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )


def _classify_words(words: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(vocabulary: list[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(vocabulary, lowercased.type))

    masks = [
        pc.or_(pc.utf8_is_numeric(words), is_in(NUMBER_WORDS)),
        is_in(_UNITS),
        pc.and_not(pc.utf8_is_title(words), is_in(SENTENCE_STARTERS)),
    ]
    word_types = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        [_NUMBER, _UNIT, _NAME],
        _LITERAL,
    )
    return word_types.astype(np.uint8)
