"""Byte-level tokenization with a cache, so each distinct word is encoded once.

At certain boundaries, the byte-level BPE split pattern always starts a new pre-token and splits the
preceding text as if the input ended there: before the last whitespace character ahead of a word,
after that character too unless it is a space, and at the end of a run of letters. Splitting at
these boundaries yields segments that can be encoded independently. Only boundaries that can be
detected from ASCII bytes are used.
"""

import string
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.texts import binary_array, flatten_bytes, list_array

# Byte classes. The first four are ASCII; the last marks UTF-8 lead bytes that may start whitespace.
_SPACE, _BREAK, _SIGN, _LETTER, _OTHER, _MAYBE_SPACE = range(6)
_ASCII_CHAR_CLASSES = {
    **dict.fromkeys(range(128), _SIGN),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(b"\t\n\x0b\x0c\r", _BREAK),
    **dict.fromkeys(b" ", _SPACE),
    **dict.fromkeys(b"\xc2\xe1\xe2\xe3", _MAYBE_SPACE),
}
_BYTE_CLASS_TABLE = bytes(_ASCII_CHAR_CLASSES.get(byte, _OTHER) for byte in range(256))

_MAX_REMEMBERED_BYTES = 2**26


class SegmentEncoder(ABC):
    """Batch text encoder. Broadcast it so that tasks on the same worker share its segment cache."""

    def __init__(self) -> None:
        empty = pa.array([], pa.large_binary())
        self.remembered = pa.record_batch({"segment": empty, "ids": empty})

    @abstractmethod
    def encode_segments(self, segments: pa.Array) -> pa.LargeBinaryArray:
        """Return each segment's token ids, packed as 32-bit integers."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Null text yields an empty list."""
        data, offsets = flatten_bytes(texts)
        boundaries = _cuts(data, offsets)
        segments = binary_array(data, boundaries).dictionary_encode()
        packed_ids, id_offsets = flatten_bytes(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return list_array(
            packed_ids.view(np.int32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        segment_idx = pc.index_in(self.remembered["segment"], segments)
        cache_idx = np.full(len(segments), -1)
        cache_idx[segment_idx.drop_null().to_numpy()] = np.flatnonzero(
            segment_idx.is_valid()
        )
        misses = segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.remembered) + np.arange(len(misses))
        new_entries = pa.record_batch(
            {"segment": misses, "ids": self.encode_segments(misses)}
        )
        cache = self.remembered = pa.concat_batches([self.remembered, new_entries])
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self.remembered.nbytes > _MAX_REMEMBERED_BYTES:
            self.remembered = self.remembered[: len(self.remembered) * 3 // 4]
        return cache["ids"].take(cache_idx)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    curr_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    in_same_text = ~is_boundary[1:-1]
    precedes_word = in_same_text & (next_class >= _SIGN) & (next_class <= _OTHER)
    is_boundary[:-2] |= precedes_word & (curr_class <= _BREAK)
    is_boundary[1:-1] |= precedes_word & (curr_class == _BREAK) | (
        curr_class == _LETTER
    ) & (next_class < _LETTER)
    return np.flatnonzero(is_boundary)
