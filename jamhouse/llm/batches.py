"""Utilities for processing Arrow text arrays inside a Spark task, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from jamhouse.llm.expressions import null_to_empty

# Working memory is roughly 20 times the size of the text being processed.
SLICE_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SYMBOL_PATTERN = r"[^\pL\pM\pN\s]+"
# An odd multiplier that mixes low bits into high bits: 2^64 divided by the golden ratio.
GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

TextTransform = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``SLICE_BYTES`` unless the session already sets a limit. Does not affect results.

    Without the cap, each task would use several times 64 MB outside the JVM heap for a single batch of texts.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def per_text(
    text: Column | str, return_type: str, transform_factory: Callable[[], TextTransform]
) -> Column:
    """Apply a transform as an Arrow UDF, treating null text as empty. Each task calls ``transform_factory`` once."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            yield from map(transform, iter_slices(texts))
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(compute, return_type)(null_to_empty(text))


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts whose start offsets fall in the same ``SLICE_BYTES`` window."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    _, first_rows, counts = np.unique(
        starts // SLICE_BYTES, return_index=True, return_counts=True
    )
    for first_row, count in zip(first_rows, counts):
        yield texts.slice(first_row, count).cast(pa.string())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class Words(NamedTuple):
    """Dictionary-encoded words in text order, each with its source ``row`` and its ``entry`` in the vocabulary."""

    row: np.ndarray
    entry: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, *, keep_symbols: bool = False) -> Words:
    """Split texts into lowercase alphanumeric tokens. With ``keep_symbols``, symbol sequences also become tokens."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SYMBOL_PATTERN, r" \0 " if keep_symbols else " "
    )
    word_lists = pc.utf8_split_whitespace(normalised)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return Words(
        word_lists.value_parent_indices().to_numpy()[non_empty],
        encoded.indices.to_numpy()[non_empty],
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def word_hashes(words: Words) -> np.ndarray:
    return hash_strings(words.vocabulary)[words.entry]


def shingle_hashes(
    rows: np.ndarray, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each ``length``-word shingle within a text, given those of the words."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(length):
        combined ^= hashes[offset : offset + count]
        combined *= GOLDEN_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    same_row = rows[:count] == rows[length - 1 :]
    return rows[:count][same_row], combined[same_row].view(np.int64)
