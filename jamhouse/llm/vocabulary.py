"""Build a corpus vocabulary with ids in descending order of frequency, and encode texts as blocks of these ids.

The vocabulary grows with the corpus, so only its most frequent words are broadcast. They cover nearly all tokens and
would be hot keys in a join. The remaining ids are looked up with a join, once per distinct word in each block.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from jamhouse.llm.batches import limit_arrow_batch_size
from jamhouse.llm.blocks import ColumnCodec, text_blocks, tokenise
from jamhouse.operators.joins import lookup
from jamhouse.operators.ranking import numbered
from jamhouse.session import release, written

# Appended to every text. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
UNKNOWN_ID = 0
BLOCK_BYTES = 8 * 2**20
# Limits on the number of broadcast words and their length in bytes. These do not affect results.
COMMON_WORDS, COMMON_WORD_BYTES = 2**20, 32


class WordCounts(NamedTuple):
    """Run-length encoded counts by id. Ids follow descending count, and N tokens have under sqrt(2 N) distinct counts."""

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    end_id: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for ``counts`` with add-one smoothing, treating all unknown words as one."""
        return (counts + 1) / (self.tokens + self.distinct + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word``, including the end token, with its ``count`` and a 1-based ``id``."""

    def count_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            word_indices, _, words = _tokenize_with_end_tokens(block["text"])
            yield pa.record_batch({"word": words, "count": np.bincount(word_indices)})

    limit_arrow_batch_size(docs.sparkSession)
    counts_by_word = (
        docs.select("text")
        .mapInArrow(count_block_words, "word string, count long")
        .groupBy("word")
    )
    return numbered(
        counts_by_word.agg(F.sum("count").alias("count")), "id", desc("count"), "word"
    )


def collect_word_counts(vocabulary: DataFrame) -> WordCounts:
    end_id = F.max(when(col("word") == END_TOKEN, col("id")).otherwise(UNKNOWN_ID))
    runs = (
        vocabulary.groupBy("count")
        .agg(F.min("id").alias("first"), count("*").alias("size"), end_id)
        .collect()
    )
    counts, first_ids, run_lengths, end_ids = np.array(
        [(0, UNKNOWN_ID, 0, UNKNOWN_ID), *sorted(runs, reverse=True)]
    ).T.copy()
    return WordCounts(
        first_ids,
        counts,
        int(counts @ run_lengths),
        int(run_lengths.sum()),
        int(end_ids.max()),
    )


def encode_blocks(
    docs: DataFrame, vocabulary: DataFrame, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Encode texts into a materialized table with one row per ``block``: ``doc_ids``, ``lengths`` and packed ``ids``."""
    is_common = (col("id") <= max_common_words) & (
        octet_length("word") <= COMMON_WORD_BYTES
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vocabulary.where(is_common).select("word", "id").toArrow()
    )

    def encode_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Encode the broadcast words, and list the rest with placeholder ids starting at ``max_common_words + 1``."""
        codec = ColumnCodec()
        common_ids = broadcast_vocab.value["id"].to_numpy()
        for block in text_blocks(batches, BLOCK_BYTES):
            word_indices, lengths, words = _tokenize_with_end_tokens(block["text"])
            # Common words missing from this block all map to one extra, unused element at the end.
            ids = np.zeros(len(words) + 1, np.int64)
            ids[
                pc.index_in(broadcast_vocab.value["word"], words)
                .fill_null(len(words))
                .to_numpy()
            ] = common_ids
            rare_indices = np.flatnonzero(ids[:-1] == 0)
            ids[rare_indices] = max_common_words + 1 + np.arange(len(rare_indices))
            arrays = {
                "doc_ids": block["doc_id"].combine_chunks(),
                "lengths": lengths,
                "rare": words.take(rare_indices),
            }
            columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            yield pa.record_batch(columns | {"ids": [codec.pack(ids[word_indices])]})
        pa.default_memory_pool().release_unused()

    def resolve_rare_ids(packed_blocks: pa.Array, rare_id_lists: pa.Array) -> pa.Array:
        codec, resolved_blocks = ColumnCodec(), []
        for packed_ids, rare_ids in zip(packed_blocks, rare_id_lists):
            (ids,) = codec.unpack(packed_ids.as_py())
            if rare_ids.is_valid:
                is_rare = ids > max_common_words
                ids[is_rare] = rare_ids.values.to_numpy()[
                    ids[is_rare] - max_common_words - 1
                ]
            resolved_blocks.append(codec.pack(ids))
        return pa.array(resolved_blocks, pa.binary())

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    partial_blocks = texts.mapInArrow(
        encode_common_words,
        "doc_ids array<long>, lengths array<long>, rare array<string>, ids binary",
    )
    partial_blocks = written(
        partial_blocks.withColumn("block", monotonically_increasing_id())
    )
    rare_words = partial_blocks.select(
        "block", posexplode("rare").alias("place", "word")
    )
    rare_word_ids = lookup(
        rare_words,
        vocabulary.where(~is_common).select("word", "id"),
        "word",
        "left",
        by="block",
    )
    ordered_ids = sort_array(collect_list(struct("place", "id")))["id"]
    rare_ids_by_block = (
        rare_word_ids.fillna({"id": UNKNOWN_ID})
        .groupBy("block")
        .agg(ordered_ids.alias("answer"))
    )
    ids = arrow_udf(resolve_rare_ids, "binary")("ids", "answer")
    joined = partial_blocks.join(rare_ids_by_block.hint("merge"), "block", "left")
    blocks = written(joined.select("block", "doc_ids", "lengths", ids.alias("ids")))
    release(partial_blocks)
    broadcast_vocab.destroy()
    return blocks


def _tokenize_with_end_tokens(
    texts: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's word index, the token count per text and the indexed words, all including end tokens."""
    word_indices, _, lengths, words = tokenise(texts)
    return (
        np.insert(word_indices, np.cumsum(lengths), len(words)),
        lengths + 1,
        pa.concat_arrays([words, pa.array([END_TOKEN])]),
    )
