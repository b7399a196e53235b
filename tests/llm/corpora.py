"""Helpers for building small test corpora. All texts, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "A",
    "12 34 -- !!",
    "\0 nul \0",
    "no\u00a0break\u2003spaces\x1cand\x85separators",
    "İstanbul ΟΔΟΣ Straße ǅ",
    "e\u0301 \u0301 J\u030c 한글 \u1112\u1161\u11ab",
    "汉字没有空格 📎📎 👩\u200d👩\u200d👧",
    "it's <|endoftext|> we'LL<|startoftext|>x <|ENDOFTEXT|> <|endof",
    "same same same same same same same same",
]
# Column names that the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = """
    _block _join_key _mask component_id count digest found home ids item_id kept key length n_shingles n_tokens node
    offset rank row score sequence_id shard size spans start uses dotted.name
""".split()


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ne su ta ri vo pe du fa go"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows(long_doc_words: int = 60_000) -> list[tuple]:
    """Return (doc_id, text) rows with edge-case texts, a very long text, a duplicate, a null ID and min/max IDs."""
    duplicate_row = (70, generate_text(40, 70))
    boundary_rows = [
        (-(2**63), generate_text(30, 71)),
        (2**63 - 1, generate_text(30, 71)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(long_doc_words, 50)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(30, 72)),
        *boundary_rows,
    ]


def drop_null_ids(rows: Iterable[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text[, lang]) rows and add `CLASHING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))
    )


def read_stored_rows(
    source: str, table: str = "documents", columns: tuple[str, ...] = ("doc_id", "text")
) -> list[tuple]:
    rows = pq.read_table(f"{source}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]
