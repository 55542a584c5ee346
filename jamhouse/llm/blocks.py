"""Tokenise texts in blocks, and compress integer columns enough to shuffle one value per word."""

import struct
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import zstandard

from jamhouse.llm.batches import sizes_to_offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"
Item = TypeVar("Item")


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``block_bytes`` each, without splitting rows."""
    return map(
        pa.Table.from_batches,
        batch_by_size(batches, lambda batch: batch.nbytes, block_bytes),
    )


class Tokens(NamedTuple):
    """Dictionary-encoded words in text order: ``entry`` indexes ``vocabulary``, and ``piece`` is the segment ID."""

    entry: np.ndarray
    piece: np.ndarray
    per_text: np.ndarray
    vocabulary: pa.Array


def tokenise(texts: pa.ChunkedArray, delimiters: bytes = b"") -> Tokens:
    """Lowercase A-Z and split on ASCII whitespace and ``delimiters``. Delimiters and line feeds also end a segment.

    Null texts produce no tokens.
    """
    lines = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"\n".join([b"", *lines, b""]).lower()

    def match_bytes(characters: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in characters for byte in range(256))), bool
        )

    is_separator = match_bytes(WHITE_SPACE + delimiters)
    starts, ends = (
        np.flatnonzero(is_separator[1:] != is_separator[:-1]).reshape(-1, 2).T
    )
    offsets = sizes_to_offsets(ends - starts).astype(np.int32)
    chars = data.translate(None, WHITE_SPACE + delimiters)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(chars)
    ).dictionary_encode()

    def count_words_between(bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(starts, bounds))

    per_segment = count_words_between(np.flatnonzero(match_bytes(b"\n" + delimiters)))
    per_text = count_words_between(
        sizes_to_offsets(np.fromiter(map(len, lines), np.int64, len(lines)) + 1)
    )
    return Tokens(
        words.indices.to_numpy(),
        np.repeat(np.arange(len(per_segment)), per_segment),
        per_text,
        words.dictionary,
    )


class ColumnCodec:
    """Serialises equal-length columns of non-negative integers, entropy-coding each byte plane separately."""

    _HEADER = "<QB"

    def __init__(self):
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, *columns: np.ndarray) -> bytes:
        n_rows = len(columns[0])
        widths = [
            (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
        ]
        stream = self._compressor.compressobj(size=n_rows * sum(widths))
        parts = [struct.pack(self._HEADER, n_rows, len(widths)), bytes(widths)]
        for column, width in zip(columns, widths):
            for plane in (
                np.ascontiguousarray(column, "<i8")
                .view(np.uint8)
                .reshape(n_rows, 8)
                .T[:width]
            ):
                parts += stream.compress(plane.tobytes()), stream.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
        return b"".join([*parts, stream.flush()])

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decode packed bytes into a matrix with one row per original column."""
        (n_rows, n_columns), start = struct.unpack_from(
            self._HEADER, packed
        ), struct.calcsize(self._HEADER)
        widths = packed[start : start + n_columns]
        columns = np.zeros((n_columns, n_rows, 8), np.uint8)
        planes = np.frombuffer(
            self._decompressor.decompress(packed[start + n_columns :]), np.uint8
        )
        plane_indices = [
            (column, byte)
            for column, width in enumerate(widths)
            for byte in range(width)
        ]
        for (column, byte), plane in zip(
            plane_indices, planes.reshape(len(plane_indices), n_rows)
        ):
            columns[column, :, byte] = plane
        return columns.view("<i8")[:, :, 0]


def iter_key_slices(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct key with the slice it occupies. ``keys`` must be sorted and non-negative."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return zip(
        keys[starts].tolist(),
        map(slice, starts.tolist(), [*starts[1:].tolist(), len(keys)]),
    )
