"""Count and rank application routes of arbitrary length.

A script that alternates between forms can produce a route with millions of titles. Route text is therefore split into
fixed-size chunks, routes are counted by a hash of their chunks, and only the top routes are reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    rank,
    sequence,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import (
    with_window_measures,
    running_sum,
    top_n_per_group,
)
from intakeboard.sources.folders import materialize, release_materialized

PIECE_CHARACTERS = 1024
_TIE_GROUP_KEYS = ["family_code", "place"]


def get_top_routes(
    segments: DataFrame, order_by: Sequence[str], applications: DataFrame, top: int
) -> DataFrame:
    """Return the `top` routes per family_code with their rank (`place`), `text`, `applications` and `submitted` counts.

    An application's route is the non-empty `text` of its `segments`, concatenated in `order_by` order. Ties in
    frequency are broken by route text.
    """
    chunks = materialize(_split_route_chunks(materialize(segments), order_by))
    digest = struct(*(bit_xor(xxhash64(lit(seed), "piece", "text")) for seed in (0, 1)))
    routes = (
        chunks.groupBy("application_id")
        .agg(digest.alias("digest"))
        .join(applications, "application_id")
        .groupBy("family_code", "digest")
        .agg(
            F.min("application_id").alias("application_id"),
            count("*").alias("applications"),
            count_if("submitted").alias("submitted"),
        )
    )
    first_chunks = routes.drop("digest").join(
        chunks.filter("piece = 0"), "application_id"
    )
    candidates = _rank_routes(first_chunks, [desc("applications"), "text"], top)
    while not (
        ties := candidates.groupBy(_TIE_GROUP_KEYS)
        .count()
        .filter(col("place") + col("count") > top + 1)
    ).isEmpty():
        with_tiebreak_index = lookup_join(
            candidates,
            _find_first_differing_chunks(
                lookup_join(candidates, ties, _TIE_GROUP_KEYS), chunks
            ),
            _TIE_GROUP_KEYS,
            "left",
        )
        with_tiebreak_text = with_tiebreak_index.join(
            chunks, ["application_id", "piece"], "left"
        )
        candidates, previous_candidates = (
            _rank_routes(with_tiebreak_text, ["place", "text"], top),
            candidates,
        )
        release_materialized(previous_candidates)
    reassembled = (
        lookup_join(chunks, candidates, "application_id")
        .groupBy(candidates.columns)
        .agg(_concat_ordered_text("text", "piece"))
    )
    return top_n_per_group(
        reassembled, "family_code", [desc("applications"), "text"], top, "place"
    )


def _split_route_chunks(segments: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Split each route at character offsets rather than segment boundaries, so equal texts produce equal chunks."""
    with_offsets = with_window_measures(
        segments, ["application_id"], order_by, end=running_sum(length("text"))
    )
    start = col("end") - length("text")
    chunk_indices = sequence(
        floor(start / PIECE_CHARACTERS), floor((col("end") - 1) / PIECE_CHARACTERS)
    )
    chunk_offset = col("piece") * PIECE_CHARACTERS - start
    part = substr(
        "text",
        greatest(chunk_offset, lit(0)) + 1,
        PIECE_CHARACTERS + least(chunk_offset, lit(0)),
    )
    parts = with_offsets.withColumn("piece", explode(chunk_indices)).withColumn(
        "part", part
    )
    return parts.groupBy("application_id", "piece").agg(
        _concat_ordered_text("part", "end")
    )


def _concat_ordered_text(text: str, order_by: str) -> Column:
    return array_join(sort_array(collect_list(struct(order_by, text)))[text], "").alias(
        "text"
    )


def _rank_routes(
    routes: DataFrame, order_by: list[Column | str], top: int
) -> DataFrame:
    """Rank routes within each family and keep those ranked `top` or better. Tied routes share the same `place`."""
    ranked = routes.withColumn(
        "place", rank().over(Window.partitionBy("family_code").orderBy(*order_by))
    )
    return materialize(ranked.filter(col("place") <= top).drop("piece", "text"))


def _find_first_differing_chunks(
    tied_routes: DataFrame, chunks: DataFrame
) -> DataFrame:
    """For each group of `count` tied routes, return the index of the first chunk that differs or is missing in one."""
    variants = lookup_join(chunks, tied_routes, "application_id").groupBy(
        *_TIE_GROUP_KEYS, "count", "piece", "text"
    )
    differing = variants.agg(count("*").alias("holders")).filter(
        col("holders") < col("count")
    )
    return differing.groupBy(_TIE_GROUP_KEYS).agg(F.min("piece").alias("piece"))
