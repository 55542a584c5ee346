"""A trie of Elias-Fano encoded levels, queried in place in a memory-mapped file (Pibiri and Venturini, 2017).

A node's children are a contiguous range of the next level, delimited by monotone *pointers*. Their labels are stored
relative to their context: each is offset by the last value of the previous range. This makes each level one increasing
sequence, in which a child is found by successor search. All lookups are vectorised over arrays of queries.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from jamhouse.llm.batches import sizes_to_offsets

NOT_FOUND = -1
# For each byte value, the positions of its set bits, followed by those of its unset bits.
_SET_BITS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    kind="stable",
)


class Bits(NamedTuple):
    """Bit-packed integers of ``width`` bits each (at most 56), stored as offsets from ``least``."""

    data: np.ndarray
    width: int
    least: int

    @classmethod
    def of(cls, values: np.ndarray, width: int | None = None) -> "Bits":
        """Pack values at the minimum width for their range, or keep only the low ``width`` bits if given."""
        base = int(values.min()) if width is None and len(values) else 0
        width = (
            int(values.max(initial=base) - base).bit_length()
            if width is None
            else width
        )
        value_bytes = (
            (values - base)
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : (width + 7) // 8]
        )
        return cls(
            _pad_to_words(
                np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
            ),
            width,
            base,
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=1)
        bit_offsets = positions * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        ) + self.least


def _pad_to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into whole 64-bit words, with enough padding to read a word from any byte offset."""
    data = np.packbits(bits, bitorder="little")
    return np.pad(data, (0, 8 + -len(data) % 8))


class _SelectIndex:
    """Finds the set bit of a given rank, locating its word by cumulative popcount and its byte by binary search."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = sizes_to_offsets(np.bitwise_count(words))
        self.total = int(self._before[-1])

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        index = np.searchsorted(self._before, ranks, "right") - 1
        word = self._words[index]
        local_rank = (ranks - self._before[index]).astype(np.uint8)
        offset = np.uint8(0)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            low_count = np.bitwise_count(word.astype(half_dtype))
            in_high_half = (local_rank >= low_count).view(np.uint8)
            shift = in_high_half * np.uint8(np.iinfo(half_dtype).bits)
            word >>= shift
            local_rank = local_rank - low_count * in_high_half
            offset = offset + shift
        return index * 64 + offset + _SET_BITS[word.astype(np.uint8), local_rank]


class EliasFano:
    """A non-decreasing sequence, stored as packed ``low`` bits and unary-coded gaps between the ``high`` bits."""

    def __init__(self, low: Bits, high: Bits):
        self.low, self.high = low, high

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        unary = np.zeros((values[-1] >> width) + len(values), bool)
        unary[(values >> width) + np.arange(len(values))] = True
        return cls(Bits.of(values, width), Bits(_pad_to_words(unary), 1, 0))

    @cached_property
    def _ones(self) -> _SelectIndex:
        return _SelectIndex(self.high.data.view("<u8"))

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self.high.data.view("<u8"))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones(positions) - positions) << self.low.width | self.low.at(
            positions
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target (the length if none) and an exact-match mask."""
        # Values with the same high bits form a bucket between two zeros. The last bucket is padding, so it is empty.
        bucket = np.minimum(targets >> self.low.width, self._zeros.total - 1)
        low = targets & (1 << self.low.width) - 1
        start = np.where(
            bucket > 0, self._zeros(np.maximum(bucket - 1, 0)) - bucket + 1, 0
        )
        bucket_end = self._zeros(bucket) - bucket
        stop = bucket_end.copy()
        active = np.flatnonzero(start < bucket_end)
        while len(active):
            lower, upper = start[active], stop[active]
            middle = lower + upper >> 1
            is_less = self.low.at(middle) < low[active]
            lower = np.where(is_less, middle + 1, lower)
            upper = np.where(is_less, upper, middle)
            start[active], stop[active] = lower, upper
            active = active[lower < upper]
        return start, (start < bucket_end) & (self.low.at(start) == low)


class PrefixNodes(NamedTuple):
    """The sorted, distinct path prefixes at one depth. ``through`` maps each path to the index of its node."""

    parent: np.ndarray
    label: np.ndarray
    through: np.ndarray


def build_prefix_nodes(paths: Sequence[np.ndarray]) -> list[PrefixNodes]:
    """Build the prefix nodes for each depth.

    ``paths`` holds one array per depth, with a label for every path. The path count times the label range must stay
    below 2^63.
    """
    levels, node_ids = [], 0
    for labels in paths:
        radix = labels.max(initial=0) + 1
        unique_keys, node_ids = _factorise(node_ids * radix + labels)
        levels.append(PrefixNodes(*np.divmod(unique_keys, radix), node_ids))
    return levels


def _factorise(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them."""
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> 63 - index_bits:
        return np.unique(keys, return_inverse=True)
    # sort is several times faster than argsort, so pack each key's original index into its low bits.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    sorted_keys = packed >> index_bits
    is_new = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int64)
    is_new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[packed & (1 << index_bits) - 1] = np.cumsum(is_new) - 1
    return sorted_keys[is_new], inverse


class Level(NamedTuple):
    """One trie level: the start offset of each parent's children, their labels, and any associated ``values``."""

    pointers: EliasFano
    labels: EliasFano
    values: list[Bits]

    @classmethod
    def of(cls, nodes: PrefixNodes, *values: np.ndarray) -> "Level":
        pointers = sizes_to_offsets(np.bincount(nodes.parent, minlength=1))
        relative_labels = np.append(0, nodes.label + 1)
        relative_labels[1:] += np.cumsum(relative_labels[pointers[:-1]])[nodes.parent]
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(relative_labels),
            list(map(Bits.of, values)),
        )

    def children(self, parents: np.ndarray, queries: PrefixNodes) -> np.ndarray:
        """Return each query node's position, or ``NOT_FOUND``, given the results for the previous level."""
        found = np.flatnonzero(parents != NOT_FOUND)
        base, end = np.zeros((2, len(parents)), np.int64)
        base[found], end[found] = self.labels.at(
            self.pointers.at(parents[found])
        ), self.pointers.at(parents[found] + 1)
        candidates = np.flatnonzero(end[queries.parent])
        context = queries.parent[candidates]
        position, is_equal = self.labels.successor(
            base[context] + queries.label[candidates] + 1
        )
        child_positions = np.full(len(queries.label), NOT_FOUND)
        child_positions[candidates] = np.where(
            is_equal & (position <= end[context]), position - 1, NOT_FOUND
        )
        return child_positions


def lookup_nodes(
    trie: Sequence[Level], queries: Sequence[PrefixNodes]
) -> Iterator[np.ndarray]:
    """Yield the positions of the query nodes in the trie, one level at a time."""
    positions = np.zeros(1, np.int64)
    for level, nodes in zip(trie, queries):
        positions = level.children(positions, nodes)
        yield positions


def write_trie(trie: Sequence[Level], uri: str) -> int:
    """Write the trie as an uncompressed Arrow file and return the table's size in bytes.

    The file is written to a temporary path and then moved into place, so task retries are safe.
    """
    rows = [
        {
            "depth": depth,
            "data": part.data.tobytes(),
            "width": part.width,
            "least": part.least,
        }
        for depth, (pointers, labels, values) in enumerate(trie)
        for part in (pointers.low, pointers.high, labels.low, labels.high, *values)
    ]
    (filesystem, path), table = _resolve_filesystem(uri), pa.Table.from_pylist(rows)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)
    return table.nbytes


def open_trie(uri: str) -> list[Level]:
    """Open a trie without decoding it. Local files are memory-mapped; remote files are read into memory."""
    filesystem, path = _resolve_filesystem(uri)
    source = (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    batch = pa.ipc.open_file(source).get_batch(0)
    parts_by_depth = {}
    _, offsets, data = batch["data"].buffers()
    buffers = np.split(
        np.frombuffer(data, np.uint8),
        np.frombuffer(offsets, np.int32)[1 : len(batch) + 1],
    )
    for row, buffer in zip(batch.drop_columns("data").to_pylist(), buffers):
        parts_by_depth.setdefault(row["depth"], []).append(
            Bits(buffer, row["width"], row["least"])
        )
    return [
        Level(EliasFano(*parts[:2]), EliasFano(*parts[2:4]), parts[4:])
        for parts in parts_by_depth.values()
    ]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
