"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of the item's distinct word shingles found in the document.
A 15-word item in a 20,000-word document has containment 1 but a Jaccard similarity of 0.0005, so fixed-length
signatures would rarely match. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and each
partition has its own signature length.

An item's signature is its k smallest shingle hashes (bottom-k MinHash). k is one more than the number of shingles of
the partition's largest item that may be missing from a matching document. A document that contains an item therefore
has at least one of its signature values, so there are no false negatives. A document probes every partition it is large
enough to match, using its hashes up to that partition's maximum value. Candidates are verified by exact containment.

Spark builds the signatures. The corpus is not shuffled: it is scanned once per *block* of items, whose size-bounded
index is serialised with the tasks. Only the matches are materialised between blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    log2,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from jamhouse.llm.batches import (
    Words,
    sizes_to_offsets,
    per_text,
    ranges,
    shingle_hashes,
    split_words,
    word_hashes,
)
from jamhouse.llm.expressions import null_to_empty, salt
from jamhouse.llm.notations import UNSPACED_SCRIPTS
from jamhouse.operators.conform import union_all
from jamhouse.operators.joins import lookup
from jamhouse.session import written

_LEAKS_SCHEMA = "array<struct<item_id long, containment double, n_words int>>"
_UNSPACED_SCRIPT_PATTERN = "|".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for the containment search.

    An item counts as leaked when a document contains at least ``threshold`` of its shingles of ``shingle_words`` words.
    Words are case-insensitive runs of letters and digits, or single characters in scripts written without spaces.
    Shingles are compared by 64-bit hash. An item shorter than ``shingle_words`` is a single shingle; an item with no
    words matches nothing. Each block holds about ``block_shingles`` shingles, at roughly 12 bytes each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_shingles: int = 8_000_000


def leaks_per_document(
    docs: DataFrame,
    items: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, the maximum ``containment`` and ``leaks`` for each document.

    ``leaks`` is a sorted array of each leaked item's ``item_id``, ``containment`` and ``n_words``. Use ``n_words`` to
    distinguish real leaks from items short enough to match by chance. Null or empty texts are clean, as is every
    document when there are no items. Texts are never truncated. Neither input is deduplicated, and null ids are
    preserved.
    """
    rows = _with_leaks(docs.select("doc_id", "text"), items, search)
    leaks = col("leaks")
    return rows.select(
        "row.doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        F.size(leaks).alias("n_items"),
        coalesce(array_max(leaks.containment), lit(0.0)).alias("containment"),
        sort_array(leaks).alias("leaks"),
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`leaks_per_document` flags as contaminated, keeping all columns."""
    return _with_leaks(docs, items, search).where(F.size("leaks") == 0).select("row.*")


def _with_leaks(
    docs: DataFrame, items: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``leaks``.

    Matches from every block but the last are materialised, keyed by text digest, and joined back.
    """
    rows = docs.select(
        struct("*").alias("row"),
        "text",
        sha2(null_to_empty("text"), 256).alias("digest"),
    )
    empty_leaks = array().cast(_LEAKS_SCHEMA)
    leaks, block_dfs = empty_leaks, []
    for index in _build_indexes(items, search):
        if leaks is not empty_leaks:
            block_dfs.append(
                written(
                    rows.select("digest", leaks.alias("leaks"))
                    .where("size(leaks) > 0")
                    .distinct()
                )
            )
        leaks = index.leaks("text")
    if not block_dfs:
        return rows.select("row", leaks.alias("leaks"))
    earlier_df = written(
        union_all(*block_dfs)
        .groupBy("digest")
        .agg(flatten(collect_list("leaks")).alias("earlier"))
    )
    last_block_df = rows.select(
        "row", "digest", leaks.alias("leaks"), salt("digest").alias("salt")
    )
    joined_df = lookup(
        last_block_df, earlier_df, "digest", "left", by="salt", keys_like=rows
    )
    return joined_df.select(
        "row", concat("leaks", coalesce("earlier", empty_leaks)).alias("leaks")
    )


def compute_signatures(items: DataFrame, search: DecontaminationConfig) -> DataFrame:
    """Compute the size ``partition`` and bottom-k MinHash ``signature`` of each item that has words.

    Also returns the item's sorted ``shingles`` of ``width`` words and the number ``needed`` for a match.
    """
    schema = "n_words int, width int, shingles array<long>"
    shingle_set = per_text(
        "text", schema, lambda: partial(_item_shingles, search=search)
    )
    shingles_df = items.select(
        col("item_id").cast("long"), shingle_set.alias("set")
    ).select("item_id", "set.*")
    threshold = Fraction(str(search.threshold))

    def min_overlap(size: Column) -> Column:
        return ceil(size.cast("long") * threshold.numerator / threshold.denominator)

    partition = ceil(log2(F.size("shingles")))
    max_size = F.pow(2, partition)
    signature = F.slice(
        "shingles", 1, (max_size - min_overlap(max_size) + 1).cast("int")
    )
    new_columns = {
        "needed": min_overlap(F.size("shingles")),
        "partition": partition,
        "signature": signature,
    }
    return written(shingles_df).where(F.size("shingles") > 0).withColumns(new_columns)


class _SizePartition:
    """Inverted index over similarly sized items, from sorted signature ``values`` to item positions (``owners``)."""

    def __init__(self, items: pa.Table):
        values = pc.list_flatten(items["signature"]).to_numpy()
        order = np.argsort(values)
        self.values = values[order]
        self.owners = (
            items["position"]
            .take(pc.list_parent_indices(items["signature"]))
            .to_numpy()[order]
        )
        self.least_needed = pc.min(items["needed"]).as_py()
        # A lookup table on the values' low bits rejects most probes before the binary search.
        self._taken = np.zeros(1 << (8 * len(values)).bit_length(), bool)
        self._taken[values & (len(self._taken) - 1)] = True

    def candidates(
        self, rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return candidate (row, item) pairs, where the item's signature contains one of the row's hashes."""
        probes = np.flatnonzero(
            (hashes <= self.values[-1]) & self._taken[hashes & (len(self._taken) - 1)]
        )
        probes = probes[sizes[rows[probes]] >= self.least_needed]
        starts = np.searchsorted(self.values, hashes[probes])
        is_match = self.values[starts] == hashes[probes]
        rows, starts = np.unique([rows[probes[is_match]], starts[is_match]], axis=1)
        counts = np.searchsorted(self.values, self.values[starts], "right") - starts
        return np.unique(
            [np.repeat(rows, counts), self.owners[ranges(starts, counts)]], axis=1
        ).T


class _BenchmarkIndex:
    """Search index for one block of items, partitioned by shingle width and item size."""

    def __init__(self, items: pa.Table):
        self._ids = items["item_id"].to_pylist()
        self._words = items["n_words"].to_pylist()
        self._needed = items["needed"].to_numpy()
        self._shingles = pc.list_flatten(items["shingles"]).to_numpy()
        self._offsets = sizes_to_offsets(
            pc.list_value_length(items["shingles"]).to_numpy()
        )
        self._partitions: dict[int, list[_SizePartition]] = {}
        numbered = items.drop_columns("shingles").append_column(
            "position", pa.array(range(len(items)))
        )
        for key in items.group_by(["width", "partition"]).aggregate([]).to_pylist():
            members = numbered.filter(
                (pc.field("width") == key["width"])
                & (pc.field("partition") == key["partition"])
            )
            self._partitions.setdefault(key["width"], []).append(
                _SizePartition(members)
            )

    def leaks(self, text: str) -> Column:
        return per_text(text, _LEAKS_SCHEMA, lambda: self._search)

    def _search(self, texts: pa.Array) -> pa.Array:
        words = _tokenise(texts)
        hashed_words = word_hashes(words)
        leaks = [[] for _ in range(len(texts))]
        for width, partitions in self._partitions.items():
            rows, hashes = shingle_hashes(words.row, hashed_words, width)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            for partition in partitions:
                pairs = partition.candidates(rows, hashes, np.diff(offsets))
                candidate_rows, starts = np.unique(pairs[:, 0], return_index=True)
                for row, candidates in zip(
                    candidate_rows, np.split(pairs[:, 1], starts[1:])
                ):
                    leaks[row] += self._verify(
                        np.sort(hashes[offsets[row] : offsets[row + 1]]), candidates
                    )
        leak_type = pa.struct(
            {"item_id": pa.int64(), "containment": pa.float64(), "n_words": pa.int32()}
        )
        return pa.array(leaks, pa.list_(leak_type))

    def _verify(
        self, doc_hashes: np.ndarray, candidates: np.ndarray
    ) -> list[tuple[int, float, int]]:
        """Return a leak for each candidate whose exact containment in the sorted ``doc_hashes`` meets the threshold."""
        sizes = self._offsets[candidates + 1] - self._offsets[candidates]
        item_hashes = self._shingles[ranges(self._offsets[candidates], sizes)]
        is_present = (
            doc_hashes.take(np.searchsorted(doc_hashes, item_hashes), mode="clip")
            == item_hashes
        )
        overlap = np.diff(sizes_to_offsets(is_present)[sizes_to_offsets(sizes)])
        matches = np.flatnonzero(overlap >= self._needed[candidates])
        return [
            (
                self._ids[candidates[i]],
                overlap[i] / sizes[i],
                self._words[candidates[i]],
            )
            for i in matches
        ]


def _build_indexes(
    items: DataFrame, search: DecontaminationConfig
) -> Iterator[_BenchmarkIndex]:
    signatures_df = compute_signatures(items, search)
    n_blocks = math.ceil(
        (signatures_df.agg(F.sum(F.size("shingles"))).first()[0] or 0)
        / search.block_shingles
    )
    for block in range(n_blocks):
        yield _BenchmarkIndex(
            signatures_df.where(
                pmod(xxhash64("item_id", "signature"), lit(n_blocks)) == block
            ).toArrow()
        )


def _tokenise(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _item_shingles(texts: pa.Array, search: DecontaminationConfig) -> pa.Array:
    words, shingle_sets = _tokenise(texts), []
    for hashes in np.split(
        word_hashes(words), np.searchsorted(words.row, np.arange(1, len(texts)))
    ):
        width = min(max(len(hashes), 1), search.shingle_words)
        shingle_sets.append(
            (
                len(hashes),
                width,
                np.unique(shingle_hashes(np.zeros(len(hashes)), hashes, width)[1]),
            )
        )
    return pa.array(
        shingle_sets,
        pa.struct(
            {
                "n_words": pa.int32(),
                "width": pa.int32(),
                "shingles": pa.list_(pa.int64()),
            }
        ),
    )
