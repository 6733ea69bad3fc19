"""Vectorised tokenisation, n-gram hashing and winnowing over all texts in a chunk.

The tokens (bytes or words) of all texts are concatenated into one flat array. `bounds` holds the
start offset of each text, followed by the total length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tokenledger.llm.tasks import python_values

WHITE_SPACE = b" \t\n\v\f\r"

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_POSITION_MASK = np.uint64(2**32 - 1)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes` are indices into the `vocabulary` of distinct words."""

    codes: np.ndarray
    vocabulary: list[bytes]
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Unlike codes, hashes are stable across chunks."""
        return np.fromiter(map(xxh3_64_intdigest, self.vocabulary), np.uint64)[
            self.codes
        ]


class Anchors(NamedTuple):
    """Winnowed positions, each with its text index and the span of the windows that selected it."""

    text: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


def concat_texts(texts: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and their offsets."""
    values = python_values(texts)
    return b"".join(values), lengths_to_offsets(list(map(len, values)))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def split_words(
    texts: pa.BinaryArray, separators: bytes, lower: bool = True
) -> EncodedWords:
    """Tokenise texts into maximal runs of non-separator bytes, lowercasing A to Z by default."""
    data, bounds = concat_texts(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[bounds] = True
    is_word_start = in_word & after_boundary[:-1]

    word_bytes = (data.lower() if lower else data).translate(None, separators)
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    word_bounds = np.searchsorted(np.flatnonzero(is_word_start), bounds)
    return EncodedWords(
        encoded.indices.to_numpy(), python_values(encoded.dictionary), word_bounds
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def gram_hashes(hashes: np.ndarray, gram_size: int) -> np.ndarray:
    """Return an order-sensitive hash of every n-gram of `gram_size` consecutive tokens."""
    count = max(len(hashes) - gram_size + 1, 0)
    combined = np.full(count, gram_size, np.uint64)
    for offset in range(gram_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def winnow(
    keys: np.ndarray, bounds: np.ndarray, gram_size: int, window: int
) -> Anchors:
    """Select the n-gram with the lowest key in every sliding window of `window` tokens within a text.

    Only the upper 32 bits of the unsigned 64-bit keys are compared, and the leftmost n-gram wins ties.
    The selection thus depends only on a window's content: identical windows select the same offset.
    """
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0))
    if not len(starts):
        return Anchors(starts, starts, starts, starts)
    rolling_min = (keys & ~_POSITION_MASK) | np.arange(len(keys), dtype=np.uint64)
    grams_per_window = window - gram_size + 1
    width = 1
    while width < grams_per_window:
        step = min(width, grams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    selected = rolling_min[starts]
    changes = np.flatnonzero(selected[1:] != selected[:-1])
    first = np.concatenate([[0], changes + 1])
    last = np.append(changes, len(starts) - 1)
    position = (selected[first] & _POSITION_MASK).astype(np.int64)
    text_index = np.searchsorted(bounds, position, "right") - 1
    return Anchors(text_index, position, starts[first], starts[last] + window)
