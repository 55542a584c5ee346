"""Store token ids in ORC files, sorted by ascending ``doc_id``.

A store is a directory with two tables. ``tokens`` has one file per *shard* (a range of documents) and one row per
document. ORC run-length encodes the integers, splits each file into stripes that tasks read in parallel, and keeps a
row index with min/max statistics and a Bloom filter on ``doc_id``, which lets readers skip stripes and row groups.
``shards`` holds each shard's start offset in the global token stream, so shards can be written independently. It is
written last, so a store without it is incomplete.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    expr,
    spark_partition_id,
    xxhash64,
)

from jamhouse.llm.batches import limit_arrow_batch_size, iter_slices
from jamhouse.llm.encoding import Encoder, broadcast_encoder
from jamhouse.llm.expressions import null_to_empty
from jamhouse.operators.joins import lookup

TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = "shard int, shard_start long"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    *,
    stripe_bytes: int = 2**24,
    index_stride: int = 1_000,
) -> None:
    """Encode each ``text`` in full with the ``tokenizer`` definition, append ``end_id`` and write a new store.

    Each shard is one shuffle partition, sized by the session config. A row group holds ``index_stride`` documents.
    A null or empty text encodes to just the end id. Every row is written, with null ``doc_id`` values last. Rows with
    the same ``doc_id`` are contiguous, ordered by text hash, and may span multiple shards.
    Empty input produces an empty store.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    # The order of duplicate rows doesn't matter, so salt them with their source partition id to avoid skew.
    salted = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = asc_nulls_last("doc_id"), "text_hash"
    sorted_texts = (
        salted.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select(texts.columns)
    )
    encode = partial(
        _encode_shard, encoder=broadcast_encoder(spark, tokenizer), end_id=end_id
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = sorted_texts.withColumn("shard", spark_partition_id()).mapInArrow(
        encode, TOKENS_SCHEMA
    )
    tokens.write.options(**orc_options).orc(f"{path}/tokens")

    # The unpartitioned window is safe because its input has only one row per file.
    shard_sizes = (
        _read_shards(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` of every stored document.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    shard_starts = spark.read.schema(SHARDS_SCHEMA).orc(f"{path}/shards")
    joined = lookup(_read_shards(spark, path), shard_starts, "shard", by="offset")
    return joined.select(
        "doc_id", expr("shard_start + offset AS start"), "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of an array of ids, encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(id_lists.offsets.to_pylist())
            ],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "long")(ids)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        keys = batch.select(["doc_id", "shard"])
        for texts in iter_slices(batch["text"]):
            ids, offsets = encoder().encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            token_columns = [
                tokens_written + offsets[:-1],
                np.diff(offsets),
                pa.ListArray.from_arrays(offsets, ids),
            ]
            column_names = [*keys.schema.names, "offset", "n_tokens", "ids"]
            yield pa.record_batch(
                keys[: len(texts)].columns + token_columns, column_names
            )
            keys = keys[len(texts) :]
            tokens_written = tokens_written + len(ids)
