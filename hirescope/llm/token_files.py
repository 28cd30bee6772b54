"""Token-id files of independent zstandard frames with a seek table.

Each document's ids are one frame with its own checksum.  A file ends with a frame
of document ids and a seek table, so a reader finds and decompresses only the
documents it wants.  The seek table is the zstandard seekable format's: a skippable
frame of each frame's compressed size, content size and XXH64 checksum (low 32
bits), then the frame count, a flag byte and a magic number.  Any zstandard tool
can decompress the files.

Executors write through Arrow's file systems to the shared folder, under names used
once; a file counts when its task has ended and the list of files names it, so lost
or repeated tasks leave no wrong data.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirescope.llm.bpe import spaced_encoder
from hirescope.session import cut_lineage, new_work_path

SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
NO_ID = -(1 << 63)


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    """The closing skippable frame for ``(compressed size, content size, checksum)`` entries."""
    body = b"".join(struct.pack("<III", *entry) for entry in entries) + struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


class TokenFile:
    """Reads single documents of one file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table = self.file.read_at(12 * frames, size - 9 - 12 * frames)
        self.entries, at = [], 0
        for entry in struct.iter_unpack("<III", table):
            self.entries.append((at, *entry))
            at += entry[0]
        self.unpack = zstandard.ZstdDecompressor().decompress
        ids = self.content(frames - 1)
        self.doc_ids = [None if i == NO_ID else i for (i,) in struct.iter_unpack("<q", ids)]

    def content(self, frame: int) -> bytes:
        """One frame's content, checked."""
        at, packed, size, checksum = self.entries[frame]
        content = self.unpack(self.file.read_at(packed, at), max_output_size=size) if size else b""
        if len(content) != size or xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return content

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
        """``(doc_id, ids as 32-bit integers)`` of the wanted documents, or of all."""
        for frame, doc_id in enumerate(self.doc_ids):
            if wanted is None or doc_id in wanted:
                yield doc_id, self.content(frame)


def document_frames(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id, frame, size, checksum``: every document's ids and an end id as a zstandard frame."""

    @F.arrow_udf("struct<frame: binary, size: bigint, checksum: bigint>")
    def pack(texts: pa.Array) -> pa.Array:
        known, squeeze, end = spaced_encoder(tokenizer_file), zstandard.ZstdCompressor(write_checksum=True).compress, struct.pack("<I", end_id)
        contents = [known.encode(text) + end for text in texts.to_pylist()]
        columns = [
            pa.array(map(squeeze, contents), pa.binary()),
            pa.array(map(len, contents), pa.int64()),
            pa.array((xxh64_intdigest(c) & 0xFFFFFFFF for c in contents), pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["frame", "size", "checksum"])

    return docs.select("doc_id", pack(F.col("text")).alias("packed")).select("doc_id", "packed.*")


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of ``doc_id``.

    Returns the list of files in order: ``part, path, n_docs, n_tokens``.  A null
    text is its end id alone.  Null ids come first; rows that repeat an id follow
    each other.  An empty table gives no file.
    """
    folder = new_work_path(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex[:8]}.zst"
        entries, ids, out = [], [], None
        for batch in batches:
            for doc_id, frame, size, checksum in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    system, name = fs.FileSystem.from_uri(path)
                    system.create_dir(name.rpartition("/")[0])
                    out = system.open_output_stream(name, compression=None)
                out.write(frame)
                entries.append((len(frame), size, checksum))
                ids.append(NO_ID if doc_id is None else doc_id)
        if out is None:
            return
        last = struct.pack(f"<{len(ids)}q", *ids)
        frame = zstandard.ZstdCompressor(write_checksum=True).compress(last)
        out.write(frame)
        out.write(seek_table([*entries, (len(frame), len(last), xxh64_intdigest(last) & 0xFFFFFFFF)]))
        out.close()
        tokens = sum(size for _, size, _ in entries) // 4
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": len(ids), "n_tokens": tokens}], schema=listed)

    listed = pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    frames = cut_lineage(document_frames(docs, tokenizer_file, end_id), "token-frames")
    ordered = frames.repartitionByRange("doc_id", "checksum").sortWithinPartitions("doc_id", "checksum")
    return cut_lineage(ordered.mapInArrow(write, "part int, path string, n_docs bigint, n_tokens bigint"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, tokens``: every document of the listed files.

    ``tokens`` holds the ids as 32-bit little-endian integers and ``start`` is the
    number of ids in all documents before.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows, held = [], 0
                for doc_id, tokens in TokenFile(path).documents():
                    rows.append({"doc_id": doc_id, "start": start, "tokens": tokens})
                    start, held = start + len(tokens) // 4, held + len(tokens)
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return starts.repartition(max(1, files.count())).mapInArrow(read, "doc_id bigint, start bigint, tokens binary")
