"""Token ids stored as ORC shards that a trainer can read stripe by stripe or look up by document id.

A shard folder contains `tokens`, with one row per document, and `manifest`, with one row per shard. Shards are
range-partitioned and sorted by document id. ORC run-length encodes the integers and keeps statistics per file, stripe
and row group, as well as Bloom filters on `doc_id`, so a lookup reads only a few row groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from intakeboard.llm.corpus import iter_batch_slices, select_texts
from intakeboard.llm.encoding import (
    ENCODING_BATCH_BYTES,
    EOS_TOKEN_ID,
    broadcast_encoder,
)
from intakeboard.operators.joins import lookup_join
from intakeboard.session import distribute_library

TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    stripe_bytes: int = 32 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Encode the documents, append `eos_token_id` to each, and write them to a folder with no existing shards.

    The manifest is written last, so its presence marks the output as complete. A null or empty text yields only the EOS
    token. Rows with a null id are dropped. Rows with duplicate ids are all written, ordered by text.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for batch_slice in map(
                batch.__getitem__,
                iter_batch_slices(batch["text"], ENCODING_BATCH_BYTES),
            ):
                ids, offsets = encoder.value.encode_documents(
                    batch_slice["text"], eos_token_id
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch_slice["doc_id"],
                        "shard": batch_slice["shard"],
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.ListArray.from_arrays(offsets, ids),
                    }
                )
                tokens_written += len(ids)

    # Texts are smaller than their token ids, so shuffle and sort first, then encode while writing.
    sorted_texts = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    tokens = sorted_texts.withColumn("shard", spark_partition_id()).mapInArrow(
        encode_shard, TOKENS_SCHEMA
    )
    tokens.write.options(**options).orc(f"{folder}/tokens")

    by_shard = _read_tokens(spark, folder).groupBy("shard")
    manifest = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest.withColumn("start", start_offset).write.orc(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's id range, document and token counts, and global token offset (`start`)."""
    return spark.read.schema(MANIFEST_SCHEMA).orc(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's global token offset (`start`), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC statistics and Bloom filters.
    """
    tokens = lookup_join(
        _read_tokens(spark, folder),
        read_manifest(spark, folder).select("shard", "start"),
        "shard",
    )
    return tokens.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{folder}/tokens")
