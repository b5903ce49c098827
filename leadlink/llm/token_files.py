"""Read and write token ids as compact binary files, in document order.

Each export attempt writes ``*.svb`` files to its own subfolder. ``manifest``, a Parquet table, lists
the files of the successful attempt with the offset of their first token. It is committed last,
atomically, and marks the folder as complete.

Each file ranks token ids by their frequency in that file, so the 256 most frequent take one byte, and
stores that ranking. Files are therefore self-contained, and the corpus is encoded only once. The
layout, all little-endian, is:

    header     8 magic bytes, then the document, null id and rank counts as uint64
    doc_ids    int64 per document, with 0 for a null id
    null_rows  uint32 per null id: the index of its document in the file
    lengths    uint32 per document
    ranking    uint32 per rank: its token id
    control    the Stream VByte control bytes of all ranks
    data       their data bytes
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.llm import stream_vbyte
from leadlink.llm.batches import (
    as_binary,
    as_lists,
    sizes_to_offsets,
    map_batches,
    run_offsets,
    broadcast_with_code,
    split_batches,
)
from leadlink.llm.tokenizing import Encoder, Tokens
from leadlink.operators.ranking import with_running_total
from leadlink.session import materialize, stored_once, get_parallelism
from leadlink.sources import files

_MAGIC = b"TOKSVB02"
_HEADER = "<8sQQQ"
_TOKENS_AT_ONCE = 1 << 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    *,
    end_id: int,
    order_by: Column | str = "doc_id",
    tokens_per_file: int = 1 << 24,
) -> None:
    """Encode each ``text`` in ``docs``, append ``end_id`` and write to ``folder`` in ascending ``order_by`` order.

    A file is closed after the chunk of documents that brings it to ``tokens_per_file``, so documents
    are never split, regardless of length. Task retries are idempotent: they rewrite the same files, each
    moved to its final name only once complete. An interrupted export can be rerun, but a completed one
    raises ``FileExistsError``. PyArrow must be able to open ``folder`` on the executors.

    A null or empty text is written as just the end id. Nulls sort first. Duplicate rows are all written,
    and ties are broken deterministically. Other columns are ignored. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    require_no_completed_export(spark, folder)
    location = files.qualify_path(spark, files.next_export_path(spark, folder))
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(location)
        for file_index, chunks in enumerate(
            _group_chunks_by_file(
                batches, broadcast_encoder.value, end_id, tokens_per_file
            )
        ):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}.svb"
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            n_tokens = sum(len(tokens.ids) for _, tokens in chunks)
            file_system.create_dir(path)
            with file_system.open_output_stream(temp_path) as stream:
                _write_file(stream, chunks)
            file_system.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch(
                {
                    "file": [f"{location.rpartition('/')[2]}/{file_name}"],
                    "n_tokens": [n_tokens],
                }
            )

    sort_cols = "place", "doc_id", "text_hash"
    sorted_docs = (
        docs.select("text", order_by, F.col("doc_id").cast("long"), F.xxhash64("text"))
        .toDF("text", *sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    written_files = materialize(
        map_batches(sorted_docs, write_partition, "file string, n_tokens long"),
        "token_files",
    )
    manifest = with_running_total(written_files, [], ["file"], F.col("n_tokens"), "end")
    stored_once(
        spark,
        f"{folder}/manifest",
        lambda: manifest.selectExpr("file", "end - n_tokens AS start", "n_tokens"),
    )


def stored_order() -> Column:
    """Return a sort key that restores the order Spark wrote scanned rows in: by file number, then position in the file."""
    file_name = F.input_file_name()
    return F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )


def require_no_completed_export(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains a completed export."""
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds finished token files")


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian 32-bit integers.
    """
    location = files.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(location)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
                doc_ids, (ids, offsets) = read_file(stream)
            for first, last in pairwise(run_offsets(offsets[:-1] // _TOKENS_AT_ONCE)):
                batch_offsets = offsets[first : last + 1]
                values = (as_binary if packed else as_lists)(
                    ids[batch_offsets[0] : batch_offsets[-1]].view("<i4"),
                    batch_offsets - batch_offsets[0],
                )
                columns = [
                    doc_ids[first:last],
                    entry["start"] + batch_offsets[:-1],
                    np.diff(batch_offsets),
                    values,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        manifest.repartitionByRange(get_parallelism(spark), "file"),
        read_partition,
        schema,
    )


def read_file(stream: BinaryIO) -> tuple[pa.Array, Tokens]:
    """Read the document ids and tokens from one file. Does not require a Spark session."""

    def read_array(count: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            stream.read(count * np.dtype(dtype).itemsize), dtype, count
        )

    magic, n_docs, n_null_ids, n_ranks = struct.unpack(
        _HEADER, stream.read(struct.calcsize(_HEADER))
    )
    if magic != _MAGIC:
        raise ValueError("not a token file")
    doc_ids = pa.array(
        read_array(n_docs, "<i8"),
        mask=np.isin(np.arange(n_docs), read_array(n_null_ids, "<u4")),
    )
    offsets = sizes_to_offsets(read_array(n_docs, "<u4"))
    ranking = read_array(n_ranks, "<u4")
    control = read_array((int(offsets[-1]) + 3) // 4, "u1")
    ids = np.empty(len(control) * 4, "<u4")
    for start in range(0, len(ids), _TOKENS_AT_ONCE):
        control_block = control[start // 4 : (start + _TOKENS_AT_ONCE) // 4]
        ranks = stream_vbyte.decode(
            control_block, read_array(stream_vbyte.data_size(control_block), "u1")
        )
        ids[start : start + _TOKENS_AT_ONCE] = ranking.take(ranks)
    return doc_ids, Tokens(ids[: offsets[-1]], offsets)


def _group_chunks_by_file(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    tokens_per_file: int,
) -> Iterator[list[tuple[pa.Array, Tokens]]]:
    chunks = []
    for chunk in split_batches(batches):
        ids, offsets = encoder.encode(chunk["text"])
        terminated_tokens = Tokens(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        # Copy the document ids so the batch's text buffers can be freed.
        chunks.append((pa.concat_arrays([chunk["doc_id"]]), terminated_tokens))
        if sum(len(tokens.ids) for _, tokens in chunks) >= tokens_per_file:
            yield chunks
            chunks.clear()
    if chunks:
        yield chunks


def _write_file(stream: BinaryIO, chunks: list[tuple[pa.Array, Tokens]]) -> None:
    doc_ids, token_chunks = zip(*chunks, strict=True)
    doc_ids = pa.concat_arrays(doc_ids)
    lengths = np.concatenate([np.diff(tokens.bounds) for tokens in token_chunks])
    n_ids = 1 + max(int(tokens.ids.max()) for tokens in token_chunks)
    counts = sum(np.bincount(tokens.ids, minlength=n_ids) for tokens in token_chunks)
    ranking = np.argsort(-counts, kind="stable")
    rank_by_id, ranking = (
        np.argsort(ranking).astype(np.uint32),
        ranking[: np.count_nonzero(counts)],
    )
    ids = pa.chunked_array([tokens.ids for tokens in token_chunks])
    blocks = (
        ids.slice(start, _TOKENS_AT_ONCE).to_numpy()
        for start in range(0, len(ids), _TOKENS_AT_ONCE)
    )
    control, data = zip(
        *(stream_vbyte.encode(rank_by_id.take(block)) for block in blocks), strict=True
    )

    stream.write(
        struct.pack(_HEADER, _MAGIC, len(doc_ids), doc_ids.null_count, len(ranking))
    )
    null_rows = np.flatnonzero(doc_ids.is_null().to_numpy(zero_copy_only=False))
    tables = (table.astype("<u4") for table in (null_rows, lengths, ranking))
    for buffer in (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        *tables,
        *control,
        *data,
    ):
        stream.write(buffer)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified Hadoop path to a PyArrow filesystem and path."""
    scheme, rest = location.split(":", 1)
    authority = "" if rest.startswith("//") else "//"
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{authority}{quote(rest, safe='/:@')}"
    )
