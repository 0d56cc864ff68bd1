"""LSH index for finding approximate matches of benchmark items in text.

Symbols are words, ignoring case and punctuation. Each item is indexed under all keys sampled from
its CGK embeddings. A key collision in a text yields a candidate window of the item's size, which is
verified by exact edit distance. Exact copies always collide. For edited copies, walks are added
until simulated trials with the maximum allowed edits reach the target recall.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
    split_by_size,
)
from blotter.llm.cgk import BOUNDARY, PHASES, Walk, compute_lsh_keys
from blotter.llm.words import TokenizedTexts, split_words

_UNKNOWN = 1
# A sample must fit within an item's shortest embedding, so short items use smaller spans.
_SPANS = np.array([1, 2, 4, 7, 12])
_BITS = 5
_TRIALS = 2000
_MAX_WALKS = 64
_COLLISION_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Tolerance:
    """Maximum edits per item word allowed in a match, and the target recall at that limit."""

    edit_rate: float = 0.15
    recall: float = 0.99

    def __post_init__(self):
        if not (0 <= self.edit_rate < 0.5 and 0 < self.recall <= 1):
            raise ValueError(
                f"the edit rate must be below 0.5 and the recall at most 1: {self}"
            )


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words, or characters for scripts without spaces."""
    normalized = pc.replace_substring(
        pc.utf8_lower(pc.utf8_normalize(texts, "NFKC")), "ß", "ss"
    )
    unspaced_scripts = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
    return split_words(
        pc.replace_substring_regex(
            normalized, rf"([{unspaced_scripts}])|[^\pL\pN\pM]", r" \1 "
        )
    )


def substring_edit_distance(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from the item to any substring of the text (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for pos, symbol in enumerate(item):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vert_plus = full_mask
    vert_minus = 0
    distance = len(item)
    min_distance = len(item)
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_plus) + vert_plus) ^ vert_plus | match_mask | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        distance += (horiz_plus >> last_bit & 1) - (horiz_minus >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_plus = (horiz_minus << 1 | ~(diag_zero | horiz_plus << 1)) & full_mask
        vert_minus = diag_zero & horiz_plus << 1 & full_mask
    return min_distance


def _prepend_boundaries(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``BOUNDARY`` to each sequence and return the updated symbols and offsets."""
    delimited = np.insert(symbols.astype(np.uint32), offsets[:-1], BOUNDARY)
    return delimited, offsets + np.arange(len(offsets))


class _LshTable:
    """Lookup table from one sample's LSH keys to their start positions in the item symbols."""

    def __init__(self, sample: np.ndarray, entries: np.ndarray):
        self.sample = sample
        self.keys = (entries >> 32).astype(np.uint32)
        self.places = entries.astype(np.int32)
        self.shift = np.uint32(max(32 - 5 - len(entries).bit_length(), 10))
        self.present = np.zeros(1 << 32 - int(self.shift), bool)
        self.present[self.keys >> self.shift] = True

    def collisions(
        self, embedding: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of embedding steps and item positions whose LSH keys collide."""
        keys = compute_lsh_keys(embedding, self.sample)
        steps = np.flatnonzero(self.present.take(keys >> self.shift))
        bucket_starts = self.keys.searchsorted(keys[steps])
        found = self.keys.take(bucket_starts, mode="clip") == keys[steps]
        steps = steps[found]
        bucket_starts = bucket_starts[found]
        bucket_sizes = self.keys.searchsorted(keys[steps], side="right") - bucket_starts
        for batch in split_by_size(bucket_sizes, _COLLISION_BATCH_SIZE):
            entry_indices = concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            yield np.repeat(steps[batch], bucket_sizes[batch]), self.places[
                entry_indices
            ]


class ItemIndex:
    """LSH index of items, identified by row index in ``texts``. Items without words never match."""

    def __init__(
        self, texts: pa.Array, tolerance: Tolerance = Tolerance(), seed: int = 0
    ):
        words = plain_words(texts)
        self._vocabulary, word_ids = words.vocabulary()
        self._symbols, self._bounds = _prepend_boundaries(
            word_ids + _UNKNOWN + 1, words.bounds
        )
        self._item_at = offsets_to_row_indices(self._bounds)
        self.lengths = words.counts
        self.allowed = (self.lengths * tolerance.edit_rate + 1e-9).astype(np.int64)
        self._walks: list[tuple[Walk, list[_LshTable]]] = []
        rng = np.random.default_rng(seed)
        size_classes = _SPANS.searchsorted(self.lengths, "right")
        for size_class in np.unique(size_classes[size_classes > 0]):
            items = np.flatnonzero(size_classes == size_class)
            self._add_walks(rng, items, _SPANS[size_class - 1], tolerance.recall)

    def _item(self, item: int) -> list[int]:
        return self._symbols[self._bounds[item] + 1 : self._bounds[item + 1]].tolist()

    def _tables(self, walk: Walk, items: np.ndarray) -> Iterator[_LshTable]:
        selected = np.isin(self._item_at, items) & (self._symbols != BOUNDARY)
        cursors = [
            offsets_to_row_indices(lengths_to_offsets(walk.stays(self._symbols, p)))
            for p in range(PHASES)
        ]
        for sample in walk.samples:
            entries = []
            for cursor in cursors:
                keys = compute_lsh_keys(self._symbols[cursor], sample)
                first = cursor[: len(keys)]
                last = cursor[sample[-1] :]
                valid = selected[first] & (self._item_at[first] == self._item_at[last])
                entries.append(
                    keys[valid].astype(np.uint64) << 32 | first[valid].view(np.uint64)
                )
            yield _LshTable(sample, np.unique(np.concatenate(entries)))

    def _edited(self, rng: np.random.Generator, item: int) -> list[int]:
        """Return the item with the most random insertions, deletions and substitutions allowed."""
        symbols = self._item(item)
        for edit_draw, relative_pos in rng.random((self.allowed[item], 2)).tolist():
            pos = int(relative_pos * len(symbols))
            symbols[pos : pos + (edit_draw > 1 / 3)] = [_UNKNOWN] * (edit_draw < 2 / 3)
        return symbols

    def _add_walks(
        self, rng: np.random.Generator, items: np.ndarray, span: int, recall: float
    ):
        """Add walks until simulated trials reach the target recall.

        Trials use the shortest quartile of the items, since short items have the fewest keys.
        """
        shortest = items[self.lengths[items] <= np.quantile(self.lengths[items], 0.25)]
        sources = rng.choice(shortest, _TRIALS)
        trials = [self._edited(rng, item) for item in sources]
        symbols, offsets = _prepend_boundaries(
            np.concatenate(trials), lengths_to_offsets(list(map(len, trials)))
        )
        trial_ids = offsets_to_row_indices(offsets)
        found = np.zeros(_TRIALS, bool)
        for _ in range(_MAX_WALKS):
            walk = Walk.draw(rng, len(self._vocabulary) + _UNKNOWN + 1, span, _BITS)
            self._walks.append((walk, list(self._tables(walk, items))))
            for text_pos, item_pos in self._collisions(symbols, self._walks[-1:]):
                found[
                    trial_ids[text_pos][
                        sources[trial_ids[text_pos]] == self._item_at[item_pos]
                    ]
                ] = True
            if found.mean() - 2 * found.std() / _TRIALS**0.5 >= recall:
                return
        raise ValueError(
            f"{_MAX_WALKS} walks reach a recall of only {found.mean():.3f}"
        )

    def _collisions(self, symbols: np.ndarray, walks: list) -> Iterator[np.ndarray]:
        """Yield pairs of start positions, in ``symbols`` and in the items, whose keys collide.

        Items generated from the same template share keys, so pairs are yielded in bounded batches.
        """
        pairs = np.empty((2, 0), np.int64)
        for walk, tables in walks:
            cursor = np.repeat(
                np.arange(len(symbols), dtype=np.int32), walk.stays(symbols)
            )
            embedding = symbols.take(cursor)
            for steps, item_pos in chain.from_iterable(
                table.collisions(embedding) for table in tables
            ):
                same_symbol = embedding[steps] == self._symbols[item_pos]
                pairs = np.hstack(
                    [pairs, [cursor[steps[same_symbol]], item_pos[same_symbol]]]
                )
                if pairs.shape[1] >= _COLLISION_BATCH_SIZE:
                    yield pairs
                    pairs = pairs[:, :0]
        yield pairs

    def _symbols_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = split_words(texts)
        distinct_tokens, token_ids = tokens.vocabulary()
        words = plain_words(distinct_tokens)
        word_ids = (
            pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
            + _UNKNOWN
            + 1
        )
        symbols = to_list_array(word_ids, words.bounds).take(token_ids)
        return _prepend_boundaries(
            symbols.values.to_numpy(), symbols.offsets.to_numpy()[tokens.bounds]
        )

    def _windows(
        self, text_pos: np.ndarray, item_pos: np.ndarray, offsets: np.ndarray
    ) -> list[list[int]]:
        """Return candidate windows as ``row, item, start, end``, merging those that overlap."""
        item = self._item_at[item_pos]
        row = offsets.searchsorted(text_pos, side="right") - 1
        start = text_pos - (item_pos - self._bounds[item] - 1) - self.allowed[item]
        order = np.lexsort([start, item, row])
        row = row[order]
        item = item[order]
        start = start[order]
        end = start + self.lengths[item] + 2 * self.allowed[item]
        is_first = run_starts(row, item)
        is_first[1:] |= start[1:] > end[:-1]
        start = np.maximum(start, offsets[row])
        end = np.minimum(end, offsets[row + 1])
        columns = [
            row[is_first],
            item[is_first],
            start[is_first],
            end[np.roll(is_first, -1)],
        ]
        return np.stack(columns, axis=1).tolist()

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the edit distance of each match, keyed by text row index and item index."""
        symbols, offsets = self._symbols_of(texts)
        distances = {}
        candidates = (
            self._windows(*batch, offsets)
            for batch in self._collisions(symbols, self._walks)
        )
        for row, item, start, end in chain.from_iterable(candidates):
            item_words = self._item(item)
            window = symbols[start:end].tolist()
            best_distance = distances.get((row, item), self.allowed[item] + 1)
            # Lower bound: each distinct item word missing from the window costs at least one edit.
            if len(set(item_words).difference(window)) < best_distance:
                if (
                    distance := substring_edit_distance(item_words, window)
                ) < best_distance:
                    distances[row, item] = distance
        return distances
