"""Read and write a corpus as binary files of token ids, ordered by ``doc_id``.

Each task attempt writes one uniquely named ``planes`` file, and Spark commits a manifest of the
files. Readers use the manifest, so orphan files from failed or retried tasks are never read.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from blotter import folders
from blotter.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    split_by_size,
    slice_batches,
    slices,
)
from blotter.llm.documents import select_texts
from blotter.llm.pieces import ID_TYPE, PieceEncoder
from blotter.llm.planes import Layout, PlaneReader, PlaneWriter
from blotter.operators.ordering import add_preceding_aggregates
from blotter.scratch import materialize, scratch_scope
from blotter.sizing import estimate_task_count

_MANIFEST_SCHEMA = "part int, file string, n_docs long, n_tokens long"
_IDS_PER_READ = 1 << 20


class _TextEncoder:
    """Encodes texts to packed ids with ``tokenizers``, treating special tokens as plain text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _splits_into_pieces(self) -> bool:
        """Return whether the text is split only by the byte-level regex and is left unmodified."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                self._tokenizer.token_to_id(byte) is not None
                for byte in ByteLevel.alphabet()
            )
            and all(token.special for token in added_tokens.values())
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode each pre-tokenized piece as a list of token ids.

        Byte-level tokens have one character per byte, so token lengths give the piece boundaries.
        """
        chunks = [np.empty(0, ID_TYPE)]
        for rows in slices(pieces, 1 << 12):
            [encoding] = self._tokenizer.encode_batch_fast(
                [pieces[rows].to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            chunks.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(chunks)
        return to_list_array(
            ids,
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(
                get_bytes_and_offsets(pieces)[1]
            ),
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        ids = range(self._tokenizer.get_vocab_size())
        return np.array(
            [len(self._tokenizer.id_to_token(token_id) or "") for token_id in ids]
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if self._splits_into_pieces():
            yield from PieceEncoder(self._encode_pieces).encode(batches)
            return
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            ids_per_text = (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            )
            packed = pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in ids_per_text], pa.binary()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})


def _append_end_token(packed: pa.BinaryArray, end_id: int) -> pa.BinaryArray:
    data, offsets = get_bytes_and_offsets(packed)
    offsets = offsets // ID_TYPE.itemsize
    ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
    return to_binary_array(ids, offsets + np.arange(len(offsets)))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: Layout = Layout(),
    source_bytes_per_file: int = 64 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new dataset at ``path``.

    A null or empty text produces only ``end_id``. Null document ids sort first, ties are broken by
    a hash of the text, and duplicate rows are preserved. An empty input gives an empty manifest.
    ``path`` must be on a file system that both Spark and PyArrow can access from the executors.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    data_uri = folders.get_qualified_uri(spark, f"{path}/data")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoder = _TextEncoder(tokenizer_broadcast.value)
        file_name = f"{partition_id:06d}-{uuid4().hex}.planes"
        file_system, directory = FileSystem.from_uri(data_uri)
        file_system.create_dir(directory)
        with file_system.open_output_stream(f"{directory}/{file_name}") as sink:
            writer = PlaneWriter(sink, layout)
            for batch in encoder.encode(batches):
                writer.add(batch["doc_id"], _append_end_token(batch["ids"], end_id))
            counts = writer.finish()["n_tokens"].to_numpy()
        entry = {
            "file": [file_name],
            "n_docs": [len(counts)],
            "n_tokens": [int(counts.sum())],
        }
        yield pa.record_batch({"part": pa.array([partition_id], pa.int32()), **entry})

    texts = select_texts(docs)
    # The text hash preserves doc_id order but lets a skewed doc_id be split across partitions.
    sorted_texts = texts.repartitionByRange(
        estimate_task_count(texts, source_bytes_per_file), "doc_id", F.xxhash64("text")
    ).sortWithinPartitions("doc_id", F.xxhash64("text"))
    with scratch_scope():
        files = materialize(
            sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        ).filter(F.col("n_docs") > 0)
        manifest = add_preceding_aggregates(
            files, [], ["part"], totals={"start": F.col("n_tokens")}
        )
        manifest.write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's ``part, file, n_docs, n_tokens`` and global token offset, ``start``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )


def _read_document_batches(reader: PlaneReader, start: int) -> Iterator[pa.RecordBatch]:
    counts = reader.documents["n_tokens"].to_numpy()
    doc_ids = reader.documents["doc_id"].combine_chunks()
    offsets = lengths_to_offsets(counts)
    for rows in split_by_size(counts, _IDS_PER_READ):
        batch_offsets = offsets[rows.start : rows.stop + 1]
        ids = to_binary_array(
            reader.ids(batch_offsets[0], batch_offsets[-1]),
            batch_offsets - batch_offsets[0],
        )
        columns = [doc_ids[rows], start + batch_offsets[:-1], counts[rows], ids]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id, start, n_tokens`` and packed ``ids``, one task per file."""
    data_uri = folders.get_qualified_uri(spark, f"{path}/data")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, directory = FileSystem.from_uri(data_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{directory}/{entry['file']}") as source:
                yield from _read_document_batches(PlaneReader(source), entry["start"])

    manifest = read_manifest(spark, path)
    repartitioned = manifest.repartitionById(max(manifest.count(), 1), "part")
    return repartitioned.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
