"""Compute shingle sets for batches of texts, as sorted 64-bit fingerprints."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
)
from blotter.llm.words import hash_strings, split_words


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``size``-word shingles, and per-text offsets.

    ASCII letters are lowercased first. A text with fewer than ``size`` words yields one shingle
    containing all of them, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    shingles, offsets = words.ngrams(size)
    is_short = (words.counts > 0) & (words.counts < size)
    short_texts = words.joined(
        concat_ranges(words.bounds[:-1][is_short], words.counts[is_short]),
        words.counts[is_short],
    )
    shingles = np.insert(shingles, offsets[:-1][is_short], hash_strings(short_texts))
    offsets = offsets + lengths_to_offsets(is_short)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_starts(shingles, offsets_to_row_indices(offsets))
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def assign_segments(
    shingles: np.ndarray, offsets: np.ndarray, num_ranges: int
) -> np.ndarray:
    """Split each set into ``num_ranges`` equal hash ranges and return each shingle's segment index.

    Segments are numbered consecutively across all sets.
    """
    return offsets_to_row_indices(offsets) * num_ranges + (
        (shingles >> 32) * num_ranges >> 32
    ).view(np.int64)
