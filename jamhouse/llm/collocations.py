"""Find collocations, phrases whose words co-occur far more often than by chance, with exact counts in two passes.

Nearly all n-grams are rare, and counting them as strings would shuffle ten times the corpus size. The first pass
therefore shuffles only their hashes into *hash partitions*, and merges each partition's Misra-Gries summaries using
more counters than its mass (total n-gram count) divided by the threshold. This guarantees that every frequent n-gram
survives as a candidate. The second pass counts these survivors exactly, grouped by text.

Hash collisions can only add false positives. The same holds for the size-bounded Bloom filter that the second pass
uses to identify survivors: each hash partition keeps its full survivor list and discards everything else. Common
phrases do not become hot keys, because each text block pre-aggregates them into a single count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    size,
    split,
    struct,
)

from jamhouse.llm import misra_gries
from jamhouse.llm.batches import (
    GOLDEN_MULTIPLIER,
    limit_arrow_batch_size,
    hash_strings,
    sizes_to_offsets,
)
from jamhouse.llm.blocks import (
    ColumnCodec,
    batch_by_size,
    iter_key_slices,
    text_blocks,
    tokenise,
)
from jamhouse.operators.joins import lookup
from jamhouse.operators.ranking import top_n_per_group
from jamhouse.session import written

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"
# Score of a phrase that occurs exactly as often as expected by chance.
CHANCE_SCORE = 1000
BLOCK_BYTES = 4 * 2**20
_MAX_BUFFERED_COUNTS = 2**19
_KEY_BITS = 32
_KEY_MASK = 2**_KEY_BITS - 1
# Each language's total word count is stored as the count of the empty phrase.
_EMPTY_PHRASE_ADDRESS = 0
_COUNT_SCHEMA = "address long, lang string, phrase string, count long"


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds and memory limits for collocation mining. The memory limits do not affect results.

    Attributes:
        min_count, max_words: a candidate has from two to ``max_words`` words and occurs at least ``min_count`` times.
        absorbing_percent: drop a candidate if a longer one containing it accounts for this percentage of its count.
        partition_counters: approximate counter budget per hash partition; larger corpora get more partitions.
        filter_bytes: maximum size of the broadcast Bloom filter, which targets four bytes per survivor.
    """

    min_count: int = 100
    max_words: int = 5
    absorbing_percent: int = 100
    partition_counters: int = 2**20
    filter_bytes: int = 64 * 2**20


def find_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the collocations per ``lang``, with ``phrase``, the counts ``a``, ``l``, ``r`` and ``n``, and ``score``.

    A phrase that occurs ``a`` times among ``n`` words, split into parts that occur ``l`` and ``r`` times, scores
    ``floor(1000 a n / (l r))``, computed exactly. The lowest-scoring split is used, with ties going to the earliest.

    A null ``lang`` becomes 'und'. Null and empty texts contribute no words, and texts are never truncated. Duplicate
    rows and overlapping occurrences are all counted. Empty input gives an empty result. Other columns are ignored.
    """
    counts = written(frequent_phrases(docs, config)).withColumn(
        "words", split("phrase", " ")
    )
    splits = (
        counts.where(size("words") > 1)
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .selectExpr(
            "lang",
            "phrase",
            "count AS a",
            "cut",
            "array_join(slice(words, 1, cut), ' ') AS head",
            "array_join(slice(words, cut + 1, size(words)), ' ') AS tail",
        )
    )
    split_counts = splits
    for part_col, count_col in {"head": "l", "tail": "r"}.items():
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        split_counts = lookup(
            split_counts, part_counts, ["lang", part_col], by="phrase", keys_like=splits
        )
    word_totals = written(counts.where("phrase = ''").selectExpr("lang", "count AS n"))
    scored = lookup(
        split_counts, word_totals, "lang", by="phrase", keys_like=splits
    ).withColumn(
        "score",
        expr(
            f"({CHANCE_SCORE} * CAST(a AS DECIMAL(38, 0)) * n) div (CAST(l AS DECIMAL(38, 0)) * r)"
        ),
    )
    min_scores = scored.groupBy("lang", "phrase", "a").agg(
        F.min(struct("score", "cut", "l", "r", "n")).alias("at")
    )

    # A phrase is never more frequent than its subphrases, so checking containing phrases one word longer is enough.
    subphrases = splits.select(
        "lang", explode(array("head", "tail")).alias("phrase"), "a"
    )
    containing_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("around")
    )
    is_not_subsumed = expr(
        f"around IS NULL OR 100 * around < {config.absorbing_percent} * a"
    )
    collocations = min_scores.join(containing_counts, ["lang", "phrase"], "left").where(
        is_not_subsumed
    )
    return collocations.select(
        "lang", "phrase", "a", "at.l", "at.r", "at.n", "at.score"
    )


def top_collocations(collocations: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` collocations per language, with ``rank`` by score, then frequency, then UTF-8 order."""
    ranked = top_n_per_group(
        collocations, ["lang"], count, desc("score"), desc("a"), "phrase"
    )
    return ranked.select(
        "lang",
        col("rang").cast("long").alias("rank"),
        *collocations.drop("lang").columns,
    )


def frequent_phrases(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the exact ``count`` of each ``lang`` and ``phrase`` that reaches ``min_count``, including single words.

    The empty phrase holds the total word count of its language.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    # Prose has fewer than one n-gram per byte, so the byte count is a conservative estimate.
    estimated_ngrams = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_partitions = math.ceil(
        estimated_ngrams / config.min_count / config.partition_counters
    )
    partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    summarise = partial(
        _summarise_blocks, partitions=partitions, max_words=config.max_words
    )
    summaries = texts.mapInArrow(summarise, "partition long, mass long, summary binary")

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _select_partition_candidates(
            batches, config.min_count, config.filter_bytes // 8 // partitions
        )

    def repartition_by_id(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "partition", col("partition").cast("int")
        ).repartitionById(partitions, "partition")

    with_mass = repartition_by_id(summaries).withColumn(
        "mass", expr("sum(mass) OVER (PARTITION BY partition)")
    )
    merged = with_mass.groupBy("partition").applyInArrow(
        select_candidates, "partition int, survivors binary, words binary"
    )
    survivors = written(merged)
    filters = dict(survivors.select("partition", "words").collect())
    broadcast_filters = spark.sparkContext.broadcast(
        [bytes(filters.get(partition, bytes(8))) for partition in range(partitions)]
    )

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counts_by_partition(
            batches, _CandidateFilter(broadcast_filters.value), config.max_words
        )

    partial_counts = texts.mapInArrow(
        count_phrases, f"partition long, counts array<struct<{_COUNT_SCHEMA}>>"
    )
    combined = repartition_by_id(
        partial_counts.unionByName(survivors.drop("words"), allowMissingColumns=True)
    )
    ordered = combined.sortWithinPartitions("partition", isnull("survivors"))
    return (
        ordered.mapInArrow(_merge_partition_counts, _COUNT_SCHEMA)
        .where(col("count") >= config.min_count)
        .drop("address")
    )


class _TokenBlock:
    """A block of tokenised texts. Each n-gram is identified by the position of its first word."""

    def __init__(self, rows: pa.Table):
        self.tokens = tokenise(rows["text"], PHRASE_DELIMITERS)
        languages = rows["lang"].combine_chunks().dictionary_encode()
        self.languages = languages.dictionary.cast(pa.string())
        self.language = np.repeat(
            languages.indices.to_numpy().astype(np.int64), self.tokens.per_text
        )
        self._word_hashes = hash_strings(self.tokens.vocabulary)[self.tokens.entry]

    def ngrams(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``max_words``, yield the n-gram hashes and a mask of the n-grams within a single segment."""
        hashes = hash_strings(self.languages)[self.language]
        segment_ids = self.tokens.piece
        for offset in range(max_words):
            word_hashes = self._word_hashes[offset:]
            hashes = (
                hashes[: len(word_hashes)] * GOLDEN_MULTIPLIER ^ word_hashes
            ) * GOLDEN_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
            yield hashes, segment_ids[: len(word_hashes)] == segment_ids[offset:]


def _ngram_addresses(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """Map each n-gram hash to an address: the partition ID in the high bits, and its key in the low bits."""
    partition = (hashes >> np.uint64(_KEY_BITS)).view(
        np.int64
    ) * partitions >> _KEY_BITS
    return partition << _KEY_BITS | hashes.view(np.int64) & _KEY_MASK


def _summarise_blocks(
    batches: Iterator[pa.RecordBatch], partitions: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the total n-gram count and an exact frequency summary for each block and hash partition."""
    codec = ColumnCodec()
    for block in map(_TokenBlock, text_blocks(batches, BLOCK_BYTES)):
        address_arrays = [
            _ngram_addresses(hashes[in_segment], partitions)
            for hashes, in_segment in block.ngrams(max_words)
        ]
        addresses, counts = np.unique(
            np.concatenate(address_arrays), return_counts=True
        )
        rows = [
            (
                partition,
                counts[span].sum(),
                codec.pack(
                    np.diff(addresses[span] & _KEY_MASK, prepend=0), counts[span]
                ),
            )
            for partition, span in iter_key_slices(addresses >> _KEY_BITS)
        ]
        if rows:
            yield pa.record_batch(
                list(zip(*rows)), names=["partition", "mass", "summary"]
            )


def _select_partition_candidates(
    batches: Iterator[pa.RecordBatch], threshold: int, max_size: int
) -> pa.RecordBatch:
    """Merge a hash partition's summaries into survivor keys and a Bloom filter of up to ``max_size`` 64-bit words."""
    first_batch, codec = next(batches), ColumnCodec()
    packed = (
        summary
        for batch in chain([first_batch], batches)
        for summary in batch["summary"].to_pylist()
    )
    summaries = (
        misra_gries.Summary(np.cumsum(deltas), counts)
        for deltas, counts in map(codec.unpack, packed)
    )
    capacity = misra_gries.required_capacity(first_batch["mass"][0].as_py(), threshold)
    keys = misra_gries.merge_summaries(summaries, capacity).possibly_frequent(threshold)
    bitset = np.zeros(max(min(len(keys) // 2, max_size), 1), np.int64)
    np.bitwise_or.at(bitset, keys * len(bitset) >> _KEY_BITS, _bloom_filter_bits(keys))
    columns = {"survivors": [codec.pack(keys)], "words": [bitset.tobytes()]}
    return pa.record_batch({"partition": first_batch["partition"][:1], **columns})


def _bloom_filter_bits(keys: np.ndarray) -> np.ndarray:
    """Return each key's mask of up to three bits within a 64-bit filter word. The key's high bits select the word."""
    return 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)


class _CandidateFilter:
    """The Bloom filters of all hash partitions."""

    def __init__(self, filters: list[bytes]):
        self._sizes = np.array([len(bitset) // 8 for bitset in filters])
        self._starts = sizes_to_offsets(self._sizes)
        self._words = np.frombuffer(b"".join(filters), np.int64)

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        return _ngram_addresses(hashes, len(self._sizes))

    def may_hold(self, addresses: np.ndarray) -> np.ndarray:
        partition = addresses >> _KEY_BITS
        keys = addresses & _KEY_MASK
        bits = _bloom_filter_bits(keys)
        return (
            self._words[
                self._starts[partition] + (keys * self._sizes[partition] >> _KEY_BITS)
            ]
            & bits
            == bits
        )


def _count_candidates(
    block: _TokenBlock, survivors: _CandidateFilter, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield word totals per language, then counts of n-grams that pass the filter along with all their subphrases."""
    (word_ids, _, _, vocabulary), names = block.tokens, [
        "address",
        "lang",
        "phrase",
        "count",
    ]
    totals = np.bincount(block.language, minlength=len(block.languages))
    addresses, empty_phrases = (
        pa.repeat(value, len(totals)) for value in (_EMPTY_PHRASE_ADDRESS, "")
    )
    yield pa.record_batch(
        [addresses, block.languages, empty_phrases, totals], names=names
    )

    # Dictionary-encode (prefix ID, last word ID) pairs so that identical n-grams get the same ID.
    ngram_ids = block.language.copy()
    is_candidate = np.ones(len(word_ids) + 1, bool)
    for offset, (hashes, in_segment) in enumerate(block.ngrams(max_words)):
        is_candidate = is_candidate[:-1] & is_candidate[1:] & in_segment
        is_candidate[is_candidate] = survivors.may_hold(
            survivors.addresses(hashes[is_candidate])
        )
        starts = np.flatnonzero(is_candidate)
        pair_keys = ngram_ids[starts] * len(vocabulary) + word_ids[starts + offset]
        ngram_ids[starts] = pa.array(pair_keys).dictionary_encode().indices
        counts = np.bincount(ngram_ids[starts])
        positions = np.empty(len(counts), np.int64)
        positions[ngram_ids[starts]] = starts
        phrases = pc.binary_join_element_wise(
            *(vocabulary.take(word_ids[positions + i]) for i in range(offset + 1)), " "
        )
        languages = block.languages.take(block.language[positions])
        yield pa.record_batch(
            [survivors.addresses(hashes[positions]), languages, phrases, counts],
            names=names,
        )


def _sum_counts(counts: list[pa.RecordBatch]) -> pa.Table:
    table = pa.Table.from_batches(counts)
    summed = table.group_by(table.column_names[:-1], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return summed.rename_columns({"count_sum": "count"}).select(table.column_names)


def _counts_by_partition(
    batches: Iterator[pa.RecordBatch], survivors: _CandidateFilter, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's candidate counts in a bounded buffer and yield them grouped by hash partition."""

    def group_by_partition(table: pa.Table) -> pa.RecordBatch:
        counts = table.sort_by("address").to_struct_array().combine_chunks()
        partitions, sizes = np.unique(
            counts.field("address").to_numpy() >> _KEY_BITS, return_counts=True
        )
        return pa.record_batch(
            {
                "partition": partitions,
                "counts": pa.ListArray.from_arrays(sizes_to_offsets(sizes), counts),
            }
        )

    blocks = map(_TokenBlock, text_blocks(batches, BLOCK_BYTES))
    totals = []
    count_batches = (
        counts
        for block in blocks
        for counts in _count_candidates(block, survivors, max_words)
    )
    for new_counts in batch_by_size(count_batches, len, _MAX_BUFFERED_COUNTS):
        totals = _sum_counts(totals + new_counts).to_batches()
        if sum(map(len, totals)) >= _MAX_BUFFERED_COUNTS:
            yield group_by_partition(pa.Table.from_batches(totals))
            totals = []
    if any(map(len, totals)):
        yield group_by_partition(pa.Table.from_batches(totals))


def _merge_partition_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each hash partition's survivor counts, which fit in its counter budget. The survivor list must come first."""
    rows = (
        row
        for b in batches
        for row in zip(
            b["partition"].to_pylist(), b["survivors"].to_pylist(), b["counts"]
        )
    )
    for partition, group in groupby(rows, itemgetter(0)):
        if survivors := next(group)[1]:
            valid_addresses = pa.array(
                np.append(
                    partition << _KEY_BITS | ColumnCodec().unpack(survivors)[0],
                    _EMPTY_PHRASE_ADDRESS,
                )
            )
            totals = []
            count_batches = (
                pa.RecordBatch.from_struct_array(counts.values)
                for _, _, counts in group
            )
            for new_counts in batch_by_size(
                count_batches, len, max(len(valid_addresses), _MAX_BUFFERED_COUNTS)
            ):
                summed = _sum_counts(totals + new_counts)
                totals = summed.filter(
                    pc.is_in(summed["address"], valid_addresses)
                ).to_batches()
            yield from totals
