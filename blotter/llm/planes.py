"""A file format that stores token ids as compressed byte or bit planes.

The token ids of a file's documents are concatenated and split into fixed-size chunks. Within a
chunk, the n-th bytes (or bits) of all ids make up plane n, and each plane is a Zstandard frame.
High planes compress well because frequent tokens have small ids; all-zero high planes are omitted.
A chunk index lets a reader fetch any range of ids without reading the other chunks.

    chunk 0: plane 0, plane 1, ... | chunk 1 | ... | chunk index | documents | trailer

The chunk index and the documents table (``doc_id, n_tokens``) are Arrow IPC streams.
"""

import struct
from collections.abc import Iterable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from blotter.llm.arrays import get_bytes_and_offsets
from blotter.llm.pieces import ID_TYPE

# Chunk index offset, documents table offset, ids per chunk, plane width in bits, and magic bytes.
_TRAILER_FORMAT = "<QQII8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAGIC = b"IDPLANE1"

_CHUNKS_SCHEMA = pa.schema(
    {"offset": pa.int64(), "n_ids": pa.int64(), "sizes": pa.list_(pa.int64())}
)
_DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


@dataclass(frozen=True)
class Layout:
    """The number of ids per chunk and the plane width: 8 for byte planes, 1 for bit planes."""

    chunk_ids: int = 1 << 18
    plane_bits: int = 8

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                f"planes have 1 or 8 bits and chunks at least one id, unlike {self}"
            )

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split ids into planes, least significant first, omitting trailing all-zero planes."""
        shifts = range(0, int(ids.max()).bit_length(), self.plane_bits)
        planes = [(ids >> shift).astype(np.uint8) for shift in shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def from_planes(self, planes: Iterable[bytes], count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from their planes."""
        ids = np.zeros(count, ID_TYPE)
        for index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            values = (
                values if self.plane_bits == 8 else np.unpackbits(values, count=count)
            )
            ids |= values.astype(ID_TYPE) << index * self.plane_bits
        return ids


class PlaneWriter:
    """Writes documents to a stream incrementally, buffering less than one chunk of ids."""

    def __init__(self, sink: pa.NativeFile, layout: Layout):
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._chunks, self._documents = [], []

    def _write_chunk(self, ids: np.ndarray) -> None:
        offset = self._sink.tell()
        frames = [
            self._compressor.compress(plane) for plane in self._layout.to_planes(ids)
        ]
        self._sink.write(b"".join(frames))
        self._chunks.append(
            {"offset": offset, "n_ids": len(ids), "sizes": list(map(len, frames))}
        )

    def _write_table(self, table: pa.Table) -> int:
        offset = self._sink.tell()
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, table.schema) as stream:
            stream.write_table(table)
        self._sink.write(buffer.getvalue())
        return offset

    def add(self, doc_ids: pa.Array, packed_ids: pa.Array) -> None:
        """Append documents and their packed token ids."""
        content, offsets = get_bytes_and_offsets(packed_ids)
        counts = np.diff(offsets) // ID_TYPE.itemsize
        self._documents.append(
            pa.record_batch([doc_ids.to_pylist(), counts], _DOCUMENTS_SCHEMA)
        )
        ids = np.concatenate([self._pending, content.view(ID_TYPE)])
        chunk_size = self._layout.chunk_ids
        *full_chunks, self._pending = np.split(
            ids, range(chunk_size, len(ids) + 1, chunk_size)
        )
        for chunk in full_chunks:
            self._write_chunk(chunk)

    def finish(self) -> pa.Table:
        """Flush the last chunk, write the indexes and trailer, and return the documents table."""
        if len(self._pending):
            self._write_chunk(self._pending)
        documents = pa.Table.from_batches(self._documents, _DOCUMENTS_SCHEMA)
        offsets = map(
            self._write_table,
            [pa.Table.from_pylist(self._chunks, _CHUNKS_SCHEMA), documents],
        )
        self._sink.write(
            struct.pack(_TRAILER_FORMAT, *offsets, *astuple(self._layout), _MAGIC)
        )
        return documents


class PlaneReader:
    """Random-access reader for token ids. It does not need Spark, so training loops can use it."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = max(source.size() - _TRAILER_BYTES, 0)
        trailer = source.read_at(_TRAILER_BYTES, trailer_offset)
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of id planes")
        index_offset, docs_offset, chunk_ids, plane_bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self.layout = Layout(chunk_ids, plane_bits)
        self.chunks = self._read_table(index_offset, docs_offset).to_pylist()
        self.documents = self._read_table(docs_offset, trailer_offset)

    def _read_table(self, start: int, end: int) -> pa.Table:
        return pa.ipc.open_stream(self._source.read_at(end - start, start)).read_all()

    def _read_chunk(self, chunk: dict) -> np.ndarray:
        frames = pa.BufferReader(
            self._source.read_at(sum(chunk["sizes"]), chunk["offset"])
        )
        planes = (
            self._decompressor.decompress(frames.read(size)) for size in chunk["sizes"]
        )
        return self.layout.from_planes(planes, chunk["n_ids"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``, relative to this file."""
        size = self.layout.chunk_ids
        chunks = map(
            self._read_chunk, self.chunks[start // size : (end + size - 1) // size]
        )
        return np.concatenate([np.empty(0, ID_TYPE), *chunks])[start % size :][
            : end - start
        ]
