"""Token ids in compact binary files, one file per range of documents.

A file holds blocks of ids.  Each block is transposed: bit plane (or byte
plane) k holds the k-th bit (byte) of every id, so the planes that rarely
change compress to almost nothing; each plane is compressed by itself with
zstandard.  After the blocks come the documents' ids and lengths, then a JSON
index of all chunks, its length, and a closing mark.  A reader can therefore
fetch any block or plane without the rest.

Documents lie in ascending id order within and across files.  A file is
complete once its manifest row exists; a retried task writes a file of its
own, so what a lost executor leaves behind is never read.

Null texts count as empty and hold only the end id.  Repeated rows are written
once each.  An empty table gives an empty manifest.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import stored
from orderlake.llm.tokens import TEXTS, encoder, slices, text_list

MARK = b"IDPLANES"
BLOCK_IDS = 65_536
MANIFEST = "path string, first_doc bigint, docs bigint, ids bigint, bytes bigint"


def split_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4).T
    if kind == "byte":
        return [plane.tobytes() for plane in octets]
    return [np.packbits(plane >> bit & 1).tobytes() for plane in octets for bit in range(8)]


def join_planes(planes: list[bytes], count: int, kind: str) -> np.ndarray:
    """The ids whose planes ``split_planes`` gave."""
    octets = np.zeros((4, count), np.uint8)
    for k, plane in enumerate(planes):
        if kind == "byte":
            octets[k] = np.frombuffer(plane, np.uint8)
        else:
            octets[k // 8] |= np.unpackbits(np.frombuffer(plane, np.uint8), count=count) << k % 8
    return np.ascontiguousarray(octets.T).view("<u4").ravel()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, which may carry a scheme as Spark writes it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class PlaneWriter:
    """Writes one file; ids are buffered up to one block."""

    def __init__(self, sink, kind: str):
        self.sink, self.kind, self.at, self.held = sink, kind, 0, bytearray()
        self.blocks, self.doc_ids, self.lengths = [], [], []
        self.squeeze = zstandard.ZstdCompressor(level=3).compress
        self._put(MARK)

    def _put(self, data: bytes) -> int:
        self.sink.write(data)
        self.at += len(data)
        return len(data)

    def _block(self, raw: bytes) -> None:
        start, ids = self.at, np.frombuffer(raw, "<u4")
        self.blocks.append([start, len(ids), [self._put(self.squeeze(p)) for p in split_planes(ids, self.kind)]])

    def add(self, doc_id: int, raw: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(raw) // 4)
        self.held += raw
        if len(self.held) >= 4 * BLOCK_IDS:
            whole = len(self.held) // (4 * BLOCK_IDS) * 4 * BLOCK_IDS
            for at in range(0, whole, 4 * BLOCK_IDS):
                self._block(bytes(self.held[at:at + 4 * BLOCK_IDS]))
            del self.held[:whole]

    def close(self) -> None:
        if self.held:
            self._block(bytes(self.held))
        tables = [[self.at, self._put(self.squeeze(np.array(x, "<i8").tobytes()))] for x in (self.doc_ids, self.lengths)]
        index = json.dumps({"planes": self.kind, "blocks": self.blocks, "docs": tables}).encode()
        self._put(index + len(index).to_bytes(8, "little") + MARK)


def read_documents(path: str) -> Iterator[tuple[int, int, bytes]]:
    """(doc_id, ids before it in the file, its ids) of every document of a file."""
    files, name = _open(path)
    with files.open_input_file(name) as f:
        size = f.size()
        tail = f.read_at(16, size - 16)
        if tail[8:] != MARK:
            raise ValueError(f"{path} is not a complete token file")
        length = int.from_bytes(tail[:8], "little")
        index = json.loads(f.read_at(length, size - 16 - length))
        expand = zstandard.ZstdDecompressor().decompress
        doc_ids, lengths = (np.frombuffer(expand(f.read_at(n, at)), "<i8") for at, n in index["docs"])
        blocks, held, start = iter(index["blocks"]), bytearray(), 0
        for doc_id, count in zip(doc_ids.tolist(), lengths.tolist()):
            while len(held) < 4 * count:
                at, ids, sizes = next(blocks)
                packed, planes = f.read_at(sum(sizes), at), []
                for n in sizes:
                    planes.append(expand(packed[:n]))
                    packed = packed[n:]
                held += join_planes(planes, ids, index["planes"]).tobytes()
            yield doc_id, start, bytes(held[:4 * count])
            del held[:4 * count]
            start += count


def _write_part(folder: str, tokenizer_path: str, end_id: int,
                kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        encode, end = encoder(tokenizer_path).encode, np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, TEXTS):
            if writer is None:
                path = posixpath.join(folder, f"part-{uuid.uuid4().hex}.ids")
                files, name = _open(path)
                sink = files.open_output_stream(name)
                writer = PlaneWriter(sink, kind)
            for doc_id, raw in zip(batch.column(0).to_pylist(), encode(text_list(batch.column(1)))):
                writer.add(doc_id, raw + end)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({
                "path": [path], "first_doc": [writer.doc_ids[0]], "docs": [len(writer.doc_ids)],
                "ids": [sum(writer.lengths)], "bytes": [writer.at]})
    return run


def _read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids"]

    def batch(rows: list) -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, [pa.int64(), pa.int64(), pa.int64(), pa.binary()])], names)

    for parts in batches:
        for path, before in zip(parts.column(0).to_pylist(), parts.column(1).to_pylist()):
            rows = []
            for doc_id, start, raw in read_documents(path):
                rows.append((doc_id, before + start, len(raw) // 4, raw))
                if len(rows) == 1000:
                    yield batch(rows)
                    rows = []
            if rows:
                yield batch(rows)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, planes: str = "byte",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents under ``folder`` and return the manifest.

    ``folder`` must be on storage that every executor can write.  The manifest
    has one row per file: ``path``, ``first_doc``, ``docs``, ``ids``, ``bytes``.
    """
    files, name = _open(folder)
    files.create_dir(name, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(_write_part(folder, tokenizer_path, end_id, planes), MANIFEST), "token_manifest")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Every document of the manifest's files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    earlier = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = manifest.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return (parts.repartition(max(1, manifest.count()), "path")
                 .mapInArrow(_read_part, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
