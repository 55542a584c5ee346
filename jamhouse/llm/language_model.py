"""Text scoring with an unpruned trigram model of a full corpus, stored as Elias-Fano tries.

Given training counts c, the probability of word w following u and v is

    P(w | u v) = (c(u v w) + a P(w | v)) / (c(u v) + a)        P(w | v) = (c(v w) + b P(w)) / (c(v) + b)

where P(w) uses add-one smoothing. This is hierarchical Dirichlet smoothing (MacKay and Peto, 1995). The prior strengths
a and b grow with the frequency of the context words, as does the number of distinct continuations. The first token of
a text has the end token as its v, and has no u.

The model is hash-partitioned into *shards* on (v, w), so a frequent word is spread across all shards. Each trie is
keyed by w, then v, then u. It holds everything P(w | u v) needs except the back-off weight a / (c(u v) + a), which is
stored with the previous token's bigram. That weight is applied to the previous token instead (Heafield et al., 2012),
so each token needs one lookup in one shard. Log probabilities are uniformly quantised and summed as integers, so scores
do not depend on partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    xxhash64,
)

from jamhouse.llm.batches import GOLDEN_MULTIPLIER, sizes_to_offsets
from jamhouse.llm.blocks import ColumnCodec, batch_by_size, iter_key_slices
from jamhouse.llm.elias_fano import (
    NOT_FOUND,
    Level,
    lookup_nodes,
    build_prefix_nodes,
    open_trie,
    write_trie,
)
from jamhouse.llm.vocabulary import (
    COMMON_WORDS,
    UNKNOWN_ID,
    WordCounts,
    count_words,
    encode_blocks,
    collect_word_counts,
)
from jamhouse.session import release

# Each stored logarithm has a quantisation error of at most 1/128 and takes about nine bits.
STEPS_PER_DECADE = 64
# Heaps' law: n tokens contain roughly PRIOR * n^0.75 distinct words.
PRIOR, _VARIETY_EXPONENT = 12.0, 0.75
_TOKENS_PER_LOOKUP = 2**18
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SizingConfig:
    """The number of tokens per shard or scoring task, and of words to broadcast. Neither affects scores."""

    shard_tokens: int = 2**20
    common_words: int = COMMON_WORDS


class Smoothing(NamedTuple):
    """Smoothing parameters derived from unigram counts. ``prior`` is the prior strength for an unseen context."""

    words: WordCounts
    prior: float

    def after_word(self, v_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prior strength b and the back-off weight for a unigram context."""
        strength = self.prior * (1 + v_counts) ** _VARIETY_EXPONENT
        return strength, strength / (v_counts + strength)

    def after_pair(self, u_counts: np.ndarray, v_counts: np.ndarray) -> np.ndarray:
        """Return the prior strength a for a bigram context, based on its expected count under independence."""
        return (
            self.prior
            * (1 + u_counts / self.words.tokens * v_counts) ** _VARIETY_EXPONENT
        )


class Model(NamedTuple):
    """A saved model. The directory at ``uri`` contains the vocabulary and one file per shard."""

    uri: str
    vocabulary: DataFrame
    smoothing: Smoothing
    shards: int


def train(
    docs: DataFrame,
    path: str,
    prior: float = PRIOR,
    sizes: SizingConfig = SizingConfig(),
) -> Model:
    """Train on ``text`` and save the model to a new directory, which must be accessible to PyArrow on all executors.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null or empty text has
    only the end token. Duplicate rows are all counted, and empty input produces a model with an empty vocabulary.
    """
    model, blocks = _fit_model(
        docs.select(lit(None).alias("doc_id"), "text"), path, prior, sizes
    )
    release(blocks)
    return model


def train_and_score(
    docs: DataFrame,
    held_out: DataFrame,
    path: str,
    prior: float = PRIOR,
    sizes: SizingConfig = SizingConfig(),
) -> tuple[Model, DataFrame]:
    """:func:`train` on ``docs``, then :func:`score` both ``docs`` and ``held_out``, encoding each text only once."""
    model, blocks = _fit_model(docs, path, prior, sizes)
    held_out_blocks = _encode_docs(held_out, model, sizes).withColumn(
        "block", -1 - col("block")
    )
    return model, _score_blocks(blocks.union(held_out_blocks), model, sizes)


def load(spark: SparkSession, path: str) -> Model:
    """Load a model saved by :func:`train`."""
    n_shards, prior = (
        spark.read.parquet(f"{path}/shards").agg(count("*"), F.first("prior")).first()
    )
    uri, vocabulary = _open_model_dir(spark, path)
    return Model(
        uri, vocabulary, Smoothing(collect_word_counts(vocabulary), prior), n_shards
    )


def score(
    docs: DataFrame, model: Model, sizes: SizingConfig = SizingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` tokens, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the text's log10 probability under the model, and ``base_score`` uses P(w) alone. A null or empty text
    is scored as its end token, and long texts are never truncated. There is one output row per input row, even for null
    or duplicate ids. A model with an empty vocabulary scores every text as 0. Other columns are ignored.
    """
    return _score_blocks(_encode_docs(docs, model, sizes), model, sizes)


def _fit_model(
    docs: DataFrame, path: str, prior: float, sizes: SizingConfig
) -> tuple[Model, DataFrame]:
    """Fit and save the model, and return it along with the encoded training blocks."""
    spark = docs.sparkSession
    with _eager_shuffle_cleanup(spark):
        count_words(docs).write.parquet(f"{path}/vocabulary")
        uri, vocabulary = _open_model_dir(spark, path)
        smoothing = Smoothing(collect_word_counts(vocabulary), prior)
        n_shards = smoothing.words.tokens // sizes.shard_tokens + 1

        def partition_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = ColumnCodec()
            for _, lengths, ids in _unpack_blocks(batches):
                trigram_counts = _sum_trigram_counts(
                    np.stack([*_trigrams(ids, lengths), np.ones_like(ids)])
                )
                payloads = [
                    (shard, codec.pack(*chunk))
                    for shard, chunk in _split_by_shard(trigram_counts, n_shards)
                ]
                yield pa.record_batch(list(zip(*payloads)), names=["shard", "parcel"])

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, batches = _peek_shard(batches)
            codec = ColumnCodec()
            trigram_counts = np.empty((4, 0), np.int64)
            chunks = (
                codec.unpack(payload)
                for batch in batches
                for payload in batch["parcel"].drop_null().to_pylist()
            )
            for buffer in batch_by_size(
                chunks, lambda chunk: chunk.shape[1], sizes.shard_tokens
            ):
                trigram_counts = np.hstack(
                    [_sum_trigram_counts(trigram_counts), *buffer]
                )
                buffer.clear()
            n_bytes = write_trie(
                _build_trie(trigram_counts, smoothing), _shard_file(uri, shard)
            )
            yield pa.record_batch({"shard": [shard], "bytes": [n_bytes]})

        blocks = encode_blocks(docs, vocabulary, sizes.common_words)
        # Write a file even for shards without n-grams, so a missing file is never mistaken for an empty shard.
        placeholders = spark.range(n_shards).selectExpr("id", "NULL")
        payloads = blocks.mapInArrow(
            partition_trigrams, "shard long, parcel binary"
        ).union(placeholders)
        manifest = (
            payloads.repartition(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(write_shard, "shard long, bytes long")
        )
        manifest.withColumn("prior", lit(float(prior))).write.parquet(f"{path}/shards")
    return Model(uri, vocabulary, smoothing, n_shards), blocks


def _encode_docs(docs: DataFrame, model: Model, sizes: SizingConfig) -> DataFrame:
    with _eager_shuffle_cleanup(docs.sparkSession):
        return encode_blocks(docs, model.vocabulary, sizes.common_words)


def _score_blocks(blocks: DataFrame, model: Model, sizes: SizingConfig) -> DataFrame:
    uri, _, smoothing, n_shards = model
    n_tasks = (
        blocks.select(explode("lengths")).agg(F.sum("col")).first()[0] or 0
    ) // sizes.shard_tokens + 1

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split lookups by shard. A skewed shard with over two tasks' worth gets several salt buckets (``lanes``)."""
        codec = ColumnCodec()
        for block, lengths, ids in _unpack_blocks(batches):
            queries = np.stack(
                [*_trigrams(ids, lengths), np.repeat(np.arange(len(lengths)), lengths)]
            )
            records = [
                (
                    shard,
                    math.ceil(len(w) / len(ids) * n_tasks / 2),
                    block,
                    codec.pack(w, v, u, np.diff(row, prepend=0)),
                )
                for shard, (w, v, u, row) in _split_by_shard(queries, n_shards)
            ]
            yield pa.record_batch(
                list(zip(*records)), names=["shard", "lanes", "block", "parcel"]
            )

    def query_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, batches = _peek_shard(batches)
        yield from _lookup_costs(batches, open_trie(_shard_file(uri, shard)), smoothing)

    def score_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lengths, ids in _unpack_blocks(batches):
            starts = sizes_to_offsets(lengths)[:-1]
            counts = smoothing.words.of(ids)
            n_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
            base_scores = np.add.reduceat(
                np.log10(smoothing.words.probability(counts)), starts
            )
            yield pa.record_batch(
                {"block": [block], "n_known": [n_known], "base_score": [base_scores]}
            )

    requests = blocks.mapInArrow(
        build_requests, "shard long, lanes long, block long, parcel binary"
    )
    salted = requests.withColumn("lane", pmod(xxhash64("block"), "lanes")).repartition(
        n_tasks, "shard", "lane"
    )
    partial_costs = salted.groupBy("shard", "lane").applyInArrow(
        query_shard, "block long, parcel binary"
    )
    costs = partial_costs.groupBy("block").applyInArrow(
        _sum_block_costs, "block long, cost array<long>"
    )
    unigram_stats = blocks.mapInArrow(
        score_unigrams, "block long, n_known array<long>, base_score array<double>"
    )
    doc_lengths = blocks.selectExpr("block", "doc_ids AS doc_id", "lengths AS n_tokens")
    joined = (
        doc_lengths.join(unigram_stats.hint("merge"), "block")
        .join(costs.hint("merge"), "block")
        .drop("block")
    )
    exploded = joined.select(inline(arrays_zip(*joined.columns)))
    scored = exploded.withColumn("score", -col("cost") / STEPS_PER_DECADE).drop("cost")
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable immediate shuffle file cleanup, for steps that write their output to the shared directory."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def _open_model_dir(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the model directory's fully qualified URI, as resolved by Spark, and its vocabulary."""
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    return vocabulary.inputFiles()[0].rpartition("/vocabulary/")[0], vocabulary


def _shard_file(uri: str, shard: int) -> str:
    return f"{uri}/trie-{shard:08d}.arrow"


def _peek_shard(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, Iterator[pa.RecordBatch]]:
    first = next(batches)
    return first["shard"][0].as_py(), chain([first], batches)


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the block id, text lengths and token ids of each block."""
    codec = ColumnCodec()
    for batch in batches:
        for block, lengths, ids in zip(batch["block"], batch["lengths"], batch["ids"]):
            yield block.as_py(), lengths.values.to_numpy(), codec.unpack(ids.as_py())[0]


def _trigrams(
    ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return w, v and u for every token. The block's final end token wraps around as the first text's context."""
    u = np.roll(ids, 2)
    u[sizes_to_offsets(lengths)[:-1]] = UNKNOWN_ID
    return ids, np.roll(ids, 1), u


def _sum_trigram_counts(trigram_counts: np.ndarray) -> np.ndarray:
    """Sum the counts of duplicate trigrams in a matrix with rows w, v, u and count."""
    unigrams, bigrams, trigrams = build_prefix_nodes(trigram_counts[:3])
    counts = np.bincount(trigrams.through, trigram_counts[3]).astype(np.int64)
    return np.stack(
        [
            unigrams.label[bigrams.parent][trigrams.parent],
            bigrams.label[trigrams.parent],
            trigrams.label,
            counts,
        ]
    )


def _split_by_shard(
    matrix: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition columns on the first two rows (w, v), yielding (shard id, submatrix) and keeping column order."""
    w, v = matrix[:2].view(np.uint64)
    hashes = (w * GOLDEN_MULTIPLIER ^ v) * GOLDEN_MULTIPLIER
    shard_ids = (hashes >> np.uint64(32)).view(np.int64) * n_shards >> 32
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    return (
        (shard, matrix.take(order[span], axis=1))
        for shard, span in iter_key_slices(shard_ids[order])
    )


def _quantised_cost(probability: np.ndarray) -> np.ndarray:
    """Return the negative log10 probability as an integer number of quantisation steps."""
    return np.rint(-STEPS_PER_DECADE * np.log10(probability)).astype(np.int64)


def _build_trie(trigram_counts: np.ndarray, smoothing: Smoothing) -> list[Level]:
    """Build the trie. Bigrams store P(w | v) and back-off(v w); trigrams store P(w | u v) / back-off(u v)."""
    unigrams, bigrams, trigrams = build_prefix_nodes(trigram_counts[:3])
    counts = smoothing.words
    c_w = counts.of(unigrams.label)[bigrams.parent]
    c_v = counts.of(bigrams.label)
    c_u = counts.of(trigrams.label)
    c_vw, c_uvw = (
        np.bincount(nodes.through, trigram_counts[3]) for nodes in (bigrams, trigrams)
    )

    strength, backoff_v = smoothing.after_word(c_v)
    bigram_probs = backoff_v * (c_vw / strength + counts.probability(c_w))
    ends_text = (unigrams.label == counts.end_id)[bigrams.parent]
    backoff_vw = np.where(ends_text, 1, 1 / (1 + c_vw / smoothing.after_pair(c_v, c_w)))
    has_u = trigrams.label != UNKNOWN_ID
    trigram_scores = (
        has_u * c_uvw / smoothing.after_pair(c_u, c_v[trigrams.parent])
        + bigram_probs[trigrams.parent]
    )
    return [
        Level.of(unigrams),
        Level.of(bigrams, _quantised_cost(bigram_probs), _quantised_cost(backoff_vw)),
        Level.of(trigrams, _quantised_cost(trigram_scores)),
    ]


def token_costs(
    queries: np.ndarray, trie: list[Level], smoothing: Smoothing
) -> np.ndarray:
    """Return the cost of each (w, v, u): its longest stored n-gram plus the next token's back-off from v and w."""
    unigrams, bigrams, trigrams = query_nodes = build_prefix_nodes(queries)
    _, bigram_idx, trigram_idx = lookup_nodes(trie, query_nodes)
    (bigram_values, backoff_values), (trigram_values,) = trie[1].values, trie[2].values

    counts, found, (bigram_costs, backoff_costs) = (
        smoothing.words,
        bigram_idx != NOT_FOUND,
        np.zeros((2, len(bigram_idx)), np.int64),
    )
    bigram_costs[found], backoff_costs[found] = bigram_values.at(
        bigram_idx[found]
    ), backoff_values.at(bigram_idx[found])
    _, backoff_v = smoothing.after_word(counts.of(bigrams.label[~found]))
    bigram_costs[~found] = _quantised_cost(backoff_v) + _quantised_cost(
        counts.probability(counts.of(unigrams.label[bigrams.parent[~found]]))
    )
    costs = bigram_costs[trigrams.parent]
    found = trigram_idx != NOT_FOUND
    costs[found] = trigram_values.at(trigram_idx[found])
    return (costs + backoff_costs[trigrams.parent])[trigrams.through]


def _lookup_costs(
    batches: Iterable[pa.RecordBatch], trie: list[Level], smoothing: Smoothing
) -> Iterator[pa.RecordBatch]:
    """For each lookup request, yield its delta-encoded row indices within the block and each row's signed cost."""
    codec = ColumnCodec()
    packed = (
        pair
        for batch in batches
        for pair in zip(batch["block"].to_pylist(), batch["parcel"].to_pylist())
    )
    unpacked = ((block, codec.unpack(payload)) for block, payload in packed)
    for requests in batch_by_size(
        unpacked, lambda request: request[1].shape[1], _TOKENS_PER_LOOKUP
    ):
        blocks, queries = zip(*requests)
        costs = token_costs(
            np.hstack([query[:3] for query in queries]), trie, smoothing
        )
        responses = []
        for (*_, deltas), query_costs in zip(
            queries, np.split(costs, np.cumsum([len(query[0]) for query in queries]))
        ):
            starts = np.flatnonzero(np.append(True, deltas[1:]))
            totals = np.add.reduceat(query_costs, starts)
            responses.append(codec.pack(deltas[starts], np.abs(totals), totals < 0))
        yield pa.record_batch({"block": blocks, "parcel": responses})


def _sum_block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one block's partial costs across all shards. Every text has at least an end token, so no row is missing."""
    codec = ColumnCodec()
    block = None
    partial_costs = []
    for batch in batches:
        block = batch["block"][:1]
        for deltas, magnitudes, is_negative in map(
            codec.unpack, batch["parcel"].to_pylist()
        ):
            partial_costs.append(
                (np.cumsum(deltas), np.where(is_negative, -magnitudes, magnitudes))
            )
    yield pa.record_batch(
        {
            "block": block,
            "cost": [np.bincount(*np.hstack(partial_costs)).astype(np.int64)],
        }
    )
