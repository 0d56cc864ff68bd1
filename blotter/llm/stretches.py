"""Split texts into segments so that identical word windows always share a partition key.

A window's anchor (its minimizer) is the smallest hash of the short n-grams it contains, as in the
winnowing algorithm of Schleimer, Wilkerson and Aiken (2003). Identical windows always share an
anchor, and adjacent windows usually do. A segment, or stretch, is a run of consecutive windows with
the same anchor, together with all the words they cover.
"""

from dataclasses import dataclass

import numpy as np

from blotter.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    position_in_run,
    concat_ranges,
    run_starts,
)
from blotter.llm.words import TokenizedTexts, mix64

# Maximum windows per segment, needed because a text that repeats one phrase never changes anchor.
MAX_WINDOWS = 256


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class Windows:
    """Sliding word windows over a batch of texts, each with a text index, word offset and anchor."""

    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    _phrases: np.ndarray
    _first_phrase: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, window_size: int) -> "Windows":
        """Build all windows of ``window_size`` words and compute their anchors.

        Anchor n-grams span two fifths of a window: long enough to be rare, but short enough to
        keep the number of segments low.
        """
        ngram_size = max(2 * window_size // 5, 1)
        ngram_hashes, ngram_offsets = words.ngrams(ngram_size)
        counts = np.maximum(words.counts - window_size + 1, 0)
        first_ngram = concat_ranges(ngram_offsets[:-1], counts)
        text_indices = offsets_to_row_indices(lengths_to_offsets(counts))
        anchor = _sliding_minimum(ngram_hashes, window_size - ngram_size + 1)[
            first_ngram
        ]
        return cls(
            text_indices,
            first_ngram - ngram_offsets[text_indices],
            anchor,
            ngram_hashes,
            first_ngram,
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's first window, window count and uniformly rehashed anchor."""
        is_start = (
            position_in_run(run_starts(self.text, self.anchor)) % MAX_WINDOWS == 0
        )
        starts = np.flatnonzero(is_start)
        return (
            starts,
            np.diff(starts, append=len(is_start)),
            mix64(self.anchor[starts]).view(np.int64),
        )

    def leads(self) -> np.ndarray:
        """Return the word offset of the anchor's first occurrence within each window."""
        is_anchor = np.isin(self._phrases, self.anchor[run_starts(self.anchor)])
        candidates = np.flatnonzero(is_anchor)
        cursors = lengths_to_offsets(is_anchor)[self._first_phrase]
        pending = np.arange(len(cursors))
        while len(pending):
            is_mismatch = (
                self._phrases[candidates[cursors[pending]]] != self.anchor[pending]
            )
            pending = pending[is_mismatch]
            cursors[pending] += 1
        return candidates[cursors] - self._first_phrase
