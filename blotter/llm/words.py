"""Vectorized word tokenization and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` has the words ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams of length ``size``, and the per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        ngram_starts = concat_ranges(self.bounds[:-1], counts)
        return rolling_hash(hash_strings(self.values), size)[
            ngram_starts
        ], lengths_to_offsets(counts)

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated texts of ``counts`` words each."""
        return pc.binary_join(
            to_list_array(self.values.take(indices), lengths_to_offsets(counts)), " "
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return."""
    tokens = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    values = tokens.values if is_nonempty.all() else tokens.values.filter(is_nonempty)
    return TokenizedTexts(
        values, lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing its 8-byte blocks, each mixed with its position."""
    data, offsets = get_bytes_and_offsets(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    counts = (np.diff(offsets) + 7) >> 3
    block_offsets = lengths_to_offsets(counts)
    bytes_left = np.repeat(
        np.diff(offsets) + 8 * block_offsets[:-1], counts
    ) - 8 * np.arange(block_offsets[-1])
    blocks = block_view[np.repeat(offsets[1:], counts) - bytes_left]
    blocks <<= (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
    mixed = mix64(blocks + bytes_left.view(np.uint64) * MULTIPLIER)
    return np.diff(lengths_to_offsets(mixed.view(np.int64))[block_offsets]).view(
        np.uint64
    )


def rolling_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash over each sliding window of ``size`` hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= MULTIPLIER
        combined += hashes[offset : offset + count]
    return combined
