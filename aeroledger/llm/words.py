"""Whitespace tokenisation of text batches, and 64-bit hashing of words and word n-grams."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from aeroledger.llm.batches import to_binary_array, flatten_text_bytes

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Hashing is vectorised across words, eight bytes at a time. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 48


class Words:
    """A batch of texts split on ASCII whitespace. Text i contains the words from `offsets[i]` up to `offsets[i + 1]`."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = flatten_text_bytes(texts)
        is_word_byte = np.concatenate([[False], ~is_whitespace(self.data), [False]])
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self.starts = boundaries[next_in_word[boundaries]]
        self.ends = boundaries[prev_in_word[boundaries]]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        encoded_words = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded_words.indices.to_numpy(), encoded_words.dictionary

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (lengths + (seed << 32)).view(np.uint64) * _GOLDEN
        hashes = mix64(
            hashes
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]], seed
            )
        return hashes


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MIX
    values ^= values >> np.uint64(27)
    values *= _SECOND_MIX
    values ^= values >> np.uint64(31)
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _GOLDEN + second)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
