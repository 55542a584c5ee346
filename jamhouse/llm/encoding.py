"""Encode text to token ids with the ``tokenizers`` library, caching the result for each distinct word.

A byte-level BPE tokenizer first splits text on a fixed pattern and never merges across those splits. Texts are
therefore split into pieces where that pattern is guaranteed to split, and each piece's ids are cached. The result is
identical to encoding the whole text, at a fraction of the cost. Other tokenizer types encode whole texts uncached.
"""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from jamhouse.llm.batches import hash_strings, sizes_to_offsets, ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The cache is reset once its pieces total this many bytes. Including ids and slots, a full cache uses about 60 MB.
REMEMBERED_BYTES = 2**24
SLOTS = 2**22
_PIECES_PER_CALL = 128

# An optional space followed by Latin, Greek or Cyrillic letters, which are stable across Unicode versions.
_WORD_PATTERN = r"^ ?[^\PL\x{530}-\x{10FFFF}]+$"
# The token for byte 0 in a byte-level vocabulary.
_NUL_TOKEN = "\u0100"
# Bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3 in UTF-8.
_IS_VISIBLE_START_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from the ``TOKENIZER_DIR`` directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def broadcast_encoder(spark: SparkSession, definition: str) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer definition and return a function that tasks call to get an encoder.

    Each Python worker caches its encoder in the broadcast value and reuses it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_or_create_encoder


class Encoder:
    """Encodes whole texts without adding special tokens. Special-token strings in the input are ordinary text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = (
            _PieceCache(self._tokenizer)
            if _is_plain_byte_bpe(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, starts, sizes, text_offsets = self._runs(texts)
        return (
            ids[ranges(starts, sizes)].astype(np.int32),
            sizes_to_offsets(sizes)[text_offsets],
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        _, _, sizes, text_offsets = self._runs(texts)
        return pa.array(np.diff(sizes_to_offsets(sizes)[text_offsets]))

    def _runs(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts as runs (slices) of a token id array.

        Returns the array, each run's start and size, and each text's offset into the runs.
        """
        if self._memory is None:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            sizes = np.fromiter(map(len, encoded), np.int64)
            return (
                np.fromiter(chain(*encoded), np.int32),
                sizes_to_offsets(sizes)[:-1],
                sizes,
                np.arange(len(texts) + 1),
            )
        pieces, text_offsets = _pretokenise(texts)
        dict_encoded = pieces.dictionary_encode()
        starts, sizes = self._memory.locate(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        return self._memory.ids, starts[indices], sizes[indices], text_offsets


class _PieceCache:
    """A direct-mapped cache of the token ``ids`` of previously encoded pieces.

    Each piece hashes to a slot, which points to the entry most recently written there. Hits are verified byte for byte.
    Arrays are preallocated and filled in place, and only the filled part uses physical memory.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._unsplit = Tokenizer(tokenizer.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        # In a byte-level vocabulary, each character of a token represents one byte.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._nul_id = vocabulary[_NUL_TOKEN]
        self._forget(REMEMBERED_BYTES)

    def locate(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset in ``ids`` and token count of each of the distinct ``pieces``, encoding cache misses."""
        if self._byte_offsets[self._count] + pieces.total_values_length > len(
            self._bytes
        ):
            self._forget(max(REMEMBERED_BYTES, pieces.total_values_length))
        slots = hash_strings(pieces) % SLOTS
        entries = self._slots[slots]
        cached_pieces = _binary_array(
            self._byte_offsets[: self._count + 1], self._bytes
        )
        misses = np.flatnonzero(pc.not_equal(cached_pieces.take(entries), pieces))

        is_word = pc.match_substring_regex(
            pieces.take(misses).cast(pa.string()), _WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_pieces),
        ):
            if len(indices):
                entries[indices] = self._remember(pieces.take(indices), encode)
        self._slots[slots[misses]] = entries[misses]
        return (
            self._id_offsets[entries],
            self._id_offsets[entries + 1] - self._id_offsets[entries],
        )

    def _forget(self, capacity: int) -> None:
        """Reset the cache to just the empty piece (entry 0). The byte ``capacity`` also bounds piece and id counts."""
        self._count, self._slots = 1, np.zeros(SLOTS, np.int32)
        self._bytes, self.ids = np.empty(capacity, np.uint8), np.empty(
            capacity, np.min_scalar_type(len(self._token_bytes))
        )
        self._byte_offsets, self._id_offsets = np.zeros((2, capacity + 2), np.int32)

    def _remember(
        self, pieces: pa.Array, encode: Callable[[list[str]], np.ndarray]
    ) -> np.ndarray:
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(texts), _PIECES_PER_CALL)
        ids = np.concatenate(
            [encode(texts[start : start + _PIECES_PER_CALL]) for start in batch_starts]
        )
        ends = np.cumsum(pc.binary_length(pieces))
        entries = self._count + np.arange(len(texts))

        used_bytes = self._byte_offsets[self._count]
        used_ids = self._id_offsets[self._count]
        self._bytes[used_bytes : used_bytes + ends[-1]] = np.frombuffer(
            "".join(texts).encode(), np.uint8
        )
        self.ids[used_ids : used_ids + len(ids)] = ids
        self._byte_offsets[entries + 1] = used_bytes + ends
        self._id_offsets[entries + 1] = used_ids + np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), ends
        )
        self._count += len(texts)
        return entries

    def _encode_pieces(self, pieces: list[str]) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.int32)

    def _encode_words(self, words: list[str]) -> np.ndarray:
        """Encode words without the regex, which would not split them. NUL is the delimiter because it never merges."""
        ids = np.array(
            self._unsplit.encode_batch_fast(["\0".join(words)])[0].ids, np.int32
        )
        return ids[ids != self._nul_id]


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits only on the standard pattern and encodes every byte unmodified."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token == _NUL_TOKEN or _NUL_TOKEN not in token
            for token in tokenizer.get_vocab()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _pretokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy pieces, and return the pieces with each text's offset into them.

    A piece starts at a space before a visible character, at a comma or full stop after an ASCII letter, and at a
    visible character after a full stop and one line break.
    """
    _, offsets, content = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content or b"", np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    is_visible = _IS_VISIBLE_START_BYTE[data]
    is_dot = data == ord(".")

    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_offsets] = True
    is_start[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_start[2:-1] |= is_dot[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    punct_positions = np.flatnonzero(is_dot | (data == ord(",")))
    is_start[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True

    piece_offsets = np.flatnonzero(is_start).astype(np.int32)
    return _binary_array(piece_offsets, data), np.searchsorted(
        piece_offsets, text_offsets
    )


def _binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
