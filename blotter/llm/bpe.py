"""Vectorized byte-level BPE that applies each merge to a whole corpus of words at once.

Each task treats its partition of the documents as the corpus. The distinct words are concatenated
into one linked list of tokens, and an inverted index maps every mergeable pair to its positions.
Merges are applied in rank order, each to all of its positions in one step, and only the adjacent
pairs are reindexed. No shuffle is needed: a word's token ids are independent of other words, so
partitioning does not affect the result.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_row_indices,
    position_in_run,
    run_starts,
    slices,
)
from blotter.llm.documents import select_texts
from blotter.llm.pieces import ID_TYPE, SPLIT_PATTERN, PieceEncoder
from blotter.llm.splitting import aligned_split_pattern

_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary. A token's id is also the merge rank of any pair that concatenates to it."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    # Flags tokens that merge into a lower rank: creating one can enable a higher-priority merge.
    early: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must include all 256 single bytes."""
        merges = sorted(
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        early = np.zeros(len(tokens), bool)
        early[left[merged < left]] = early[right[merged < right]] = True
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(tokens, byte_ids, left << 32 | right, merged.astype(np.int32), early)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NONE`` if it is not mergeable."""
        if not len(self.pair_keys):
            return np.full(len(left), _NONE)
        keys = left.astype(np.int64) << 32 | right
        indices = np.minimum(self.pair_keys.searchsorted(keys), len(self.pair_keys) - 1)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NONE
        )


class _BpeMergeState:
    """Words as doubly linked token lists. Tokens and pairs are indexed by starting byte offset."""

    def __init__(self, vocabulary: Vocabulary, words: pa.BinaryArray):
        data, self.bounds = get_bytes_and_offsets(words)
        self.vocabulary = vocabulary
        self.token = vocabulary.byte_ids[data]
        self.next = np.arange(1, len(data) + 1, dtype=np.int32)
        self.previous = self.next - 2
        self.next[self.bounds[1:] - 1] = self.previous[self.bounds[:-1]] = _NONE
        self.rank = np.full(len(data), _NONE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self.due: list[int] = []

        # A word in the vocabulary maps directly to its token, even if no merge sequence builds it.
        word_ids = pc.index_in(words, vocabulary.tokens).fill_null(_NONE).to_numpy()
        in_vocab = (word_ids != _NONE)[offsets_to_row_indices(self.bounds)]
        self.token[in_vocab] = _NONE
        self.token[self.bounds[:-1][word_ids != _NONE]] = word_ids[word_ids != _NONE]
        self._index(np.flatnonzero(~in_vocab & (self.next != _NONE)).astype(np.int32))

    def _index(self, starts: np.ndarray) -> None:
        """Index the pairs starting at these positions by merge rank."""
        ranks = self.vocabulary.rank_of(
            self.token[starts], self.token[self.next[starts]]
        )
        self.rank[starts] = ranks
        order = ranks.argsort()
        ranks, starts = ranks[order], starts[order]
        run_offsets = np.flatnonzero(run_starts(ranks))
        runs = pairwise([*run_offsets.tolist(), len(ranks)])
        for rank, (run_start, run_end) in zip(ranks[run_offsets].tolist(), runs):
            if rank != _NONE:
                if rank not in self.positions:
                    heapq.heappush(self.due, rank)
                self.positions[rank].append(starts[run_start:run_end])

    def _claim(self, rank: int) -> np.ndarray:
        """Pop the positions to merge next at this rank, leftmost first, skipping stale entries."""
        starts = np.concatenate(self.positions.pop(rank))
        starts = np.sort(starts[self.rank[starts] == rank])
        if self.vocabulary.early[rank]:
            first_in_word = run_starts(self.bounds.searchsorted(starts, side="right"))
            self._index(starts[~first_in_word])
            return starts[first_in_word]
        overlapping = self.next[starts[:-1]] == starts[1:]
        if overlapping.any():
            return starts[
                position_in_run(np.concatenate([[True], ~overlapping])) % 2 == 0
            ]
        return starts

    def _merge(self, rank: int, starts: np.ndarray) -> None:
        right_pos = self.next[starts]
        prev_pos = self.previous[starts]
        next_pos = self.next[right_pos]
        self.token[starts], self.next[starts] = rank, next_pos
        self.token[right_pos] = self.rank[right_pos] = self.rank[starts] = _NONE
        has_next = next_pos != _NONE
        self.previous[next_pos[has_next]] = starts[has_next]
        has_prev = (prev_pos != _NONE) & (self.token[prev_pos] != _NONE)
        self._index(np.concatenate([prev_pos[has_prev], starts[has_next]]))

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the flat token ids and per-word offsets."""
        while self.due:
            rank = heapq.heappop(self.due)
            if len(starts := self._claim(rank)):
                self._merge(rank, starts)
        remaining = np.flatnonzero(self.token != _NONE)
        return self.token[remaining].astype(ID_TYPE), remaining.searchsorted(
            self.bounds
        )


def encode_pieces(
    vocabulary: Vocabulary, pieces: pa.StringArray, pattern: str = SPLIT_PATTERN
) -> pa.ListArray:
    """Return each string's token ids, pre-tokenizing with ``pattern`` and merging in one pass."""
    pretokenize = regex.compile(pattern).findall
    words = []
    word_counts = []
    for row_slice in slices(pieces, 1 << 16):
        matches = [
            pretokenize(piece)
            for piece in pieces[row_slice].to_numpy(zero_copy_only=False)
        ]
        words.append(pa.array(list(chain.from_iterable(matches)), pa.binary()))
        word_counts.extend(map(len, matches))
    ids, offsets = _BpeMergeState(
        vocabulary, pa.chunked_array(words, pa.binary()).combine_chunks()
    ).run()
    return to_list_array(
        ids, offsets[lengths_to_offsets(np.array(word_counts, np.int64))]
    )


def _decode(vocabulary: Vocabulary, packed_ids: pa.BinaryArray) -> pa.BinaryArray:
    data, offsets = get_bytes_and_offsets(packed_ids)
    tokens = vocabulary.tokens.take(data.view(ID_TYPE))
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    decoded, token_offsets = get_bytes_and_offsets(tokens)
    return to_binary_array(decoded, token_offsets[offsets // ID_TYPE.itemsize])


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to bytes. Null decodes to empty bytes; unknown ids raise an error."""

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _decode(vocabulary, batch[row_slice]) for row_slice in slices(batch)
            )

    return decode_ids(ids)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id, ids, n_tokens`` per row, with ids packed as little-endian 32-bit integers.

    Null or empty text produces no ids. Special tokens are not recognized and are encoded as plain
    text. ``round_trip`` also decodes the ids into a binary ``decoded`` column in the same pass.
    """
    encode_fn = partial(encode_pieces, vocabulary, pattern=aligned_split_pattern())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in PieceEncoder(encode_fn).encode(batches):
            if round_trip:
                batch = batch.append_column(
                    "decoded", _decode(vocabulary, batch["ids"])
                )
            yield batch

    schema = "doc_id long, ids binary" + (", decoded binary" if round_trip else "")
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    return (
        select_texts(docs)
        .mapInArrow(encode_batches, schema)
        .withColumn("n_tokens", n_tokens)
    )
