"""Split text into pieces and cache the token ids of each distinct piece.

A byte-level BPE tokenizer pre-tokenizes text with ``SPLIT_PATTERN`` and never merges across a split.
Some of those boundaries can be detected from two or three bytes. Splitting there gives roughly
word-sized pieces that repeat often, and concatenating their ids gives the ids of the full text.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import to_binary_array, get_bytes_and_offsets, slice_batches

# Matches contractions, then runs of letters, digits or other symbols with an optional leading
# space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are passed between operators in this dtype, packed into one binary value per document.
ID_TYPE = np.dtype("<u4")

_OTHER, _ALPHANUMERIC, _PUNCTUATION, _SPACE, _NOT_ASCII = range(5)
_BYTE_CLASSES = np.full(256, _NOT_ASCII, np.uint8)
_BYTE_CLASSES[:128] = _OTHER
_BYTE_CLASSES[33:127] = [
    _ALPHANUMERIC if chr(c).isalnum() else _PUNCTUATION for c in range(33, 127)
]
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def split_into_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pieces of all texts as a flat array, and each text's offsets into it.

    A piece ends where ASCII whitespace follows a character known not to be whitespace, and where
    ASCII punctuation follows an ASCII letter or digit.
    """
    content, text_offsets = get_bytes_and_offsets(texts)
    byte_classes = np.frombuffer(
        content.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (after == _SPACE) & (before != _SPACE) & (before != _OTHER)
    is_boundary[1:-1] |= (after == _PUNCTUATION) & (before == _ALPHANUMERIC)
    ambiguous_offsets = np.flatnonzero(is_boundary[1:-1] & (before == _NOT_ASCII)) + 1
    is_boundary[ambiguous_offsets] = ~np.isin(
        content[ambiguous_offsets - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(content, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


class PieceEncoder:
    """Caching text encoder that calls ``encode_pieces`` in batches, on cache misses only.

    ``encode_pieces`` maps an array of strings to lists of unsigned 32-bit ids. Entries are evicted
    when the cache exceeds its memory limit, which affects speed but not results.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.StringArray], pa.ListArray],
        buffer_bytes: int = 8 << 20,
        cache_bytes: int = 20 << 20,
    ):
        self._gathered_bytes = buffer_bytes
        self._remembered_bytes = cache_bytes
        self._encode_pieces = encode_pieces
        self._known = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_together(
        self, batches: list[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if self._known.nbytes + self._ids.nbytes > self._remembered_bytes:
            # Frequent pieces tend to appear first, so evict the newer half of the cache.
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
        splits = [split_into_pieces(batch["text"]) for batch in batches]
        # Dictionary encoding orders values by first appearance, so cached pieces keep their indices.
        encoded = pa.chunked_array(
            [self._known, *(pieces for pieces, _ in splits)]
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        indices = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        )
        position = len(self._known)
        if encoded.num_chunks:
            self._known = encoded.chunks[-1].dictionary
            new_ids = self._encode_pieces(self._known[position:].cast(pa.string()))
            self._ids = pa.concat_arrays([self._ids, new_ids])
        for batch, (pieces, offsets) in zip(batches, splits):
            ids = self._ids.take(
                indices[position : position + len(pieces)].combine_chunks()
            )
            position += len(pieces)
            packed_ids = to_binary_array(
                ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]
            )
            yield batch.append_column("ids", packed_ids).drop_columns("text")

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the input rows with ``text`` replaced by ``ids``, packed as ``ID_TYPE``."""
        buffer, size = [], 0
        for batch in slice_batches(batches):
            buffer.append(batch)
            if (size := size + batch.nbytes) >= self._gathered_bytes:
                yield from self._encode_together(buffer)
                buffer, size = [], 0
        yield from self._encode_together(buffer)
