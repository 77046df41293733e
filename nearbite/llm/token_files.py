"""Token ids in seekable Zstandard files: any document can be read without the others.

One file per range of document ids. Each document's ids, as little-endian
unsigned 32-bit integers, are an independent Zstandard frame. A skippable frame
lists the document ids, and a trailing seek table in the public seekable format
gives every frame's size and checksum. Any Zstandard program can decompress
the whole file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearbite.llm import files, tables, tokens
from nearbite.session import scratch_path

# Constants of the Zstandard frame format and its seekable extension.
_SKIPPABLE = 0x184D2A50
_SEEK_TABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80


class SeekableWriter:
    """Writes one file; every ``add`` becomes a frame of its own."""

    def __init__(self, out: BinaryIO, level: int = 3):
        self.out, self.compressor = out, zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []

    def add(self, doc_id: int | None, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        known = np.array([i is not None for i in self.doc_ids], "u1")
        ids = np.array([i or 0 for i in self.doc_ids], "<i8")
        index = known.tobytes() + ids.tobytes()
        self.out.write(struct.pack("<II", _SKIPPABLE, len(index)) + index)
        entries = [*self.entries, (len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        table = np.array(entries, "<u4").tobytes()
        footer = struct.pack("<IBI", len(entries), _WITH_CHECKSUMS, _SEEKABLE)
        self.out.write(struct.pack("<II", _SEEK_TABLE, len(table) + len(footer)) + table + footer)


class SeekableReader:
    """Finds and checks the frames of one file, reading its tables first."""

    def __init__(self, file: BinaryIO):
        size = file.seek(0, 2)
        file.seek(size - 9)
        n, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != _SEEKABLE or flags != _WITH_CHECKSUMS:
            raise ValueError("not a seekable Zstandard file with checksums")
        file.seek(size - 9 - 12 * n)
        self.table = np.frombuffer(file.read(12 * n), "<u4").reshape(n, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        file.seek(int(self.starts[n - 1]) + 8)
        index = file.read(int(self.table[n - 1, 0]) - 8)
        known, ids = np.frombuffer(index[: n - 1], "u1"), np.frombuffer(index[n - 1 :], "<i8")
        self.doc_ids = [i if k else None for k, i in zip(known.tolist(), ids.tolist(), strict=True)]
        self.file, self.decompressor = file, zstandard.ZstdDecompressor()

    def frame(self, k: int) -> bytes:
        """The ids of the file's ``k``-th document; raises if they differ from those written."""
        compressed, size, checksum = self.table[k].tolist()
        self.file.seek(int(self.starts[k]))
        data = self.decompressor.decompress(self.file.read(compressed), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def find(self, doc_ids: Iterable[int | None]) -> Iterator[tuple[int | None, bytes]]:
        """The requested documents that this file holds; other frames stay unread."""
        wanted = set(doc_ids)
        return ((i, self.frame(k)) for k, i in enumerate(self.doc_ids) if i in wanted)


def write_token_files(docs: DataFrame, spec: str, end_id: int, folder: str) -> None:
    """Encode every text and write ids in ascending ``doc_id`` order (null first), ``end_id`` after each text.

    Null texts are written as empty ones. Repeated ids are all written, in order
    of their texts. An empty table gives an empty manifest.
    """
    end = struct.pack("<I", end_id)

    def write(out: BinaryIO, batches: files.Batches) -> int:
        encoder, writer = tokens.encoder(spec), SeekableWriter(out)
        for batch in batches:
            ids = iter(batch["doc_id"].to_pylist())
            for group in tokens.in_groups(batch["text"].to_pylist()):
                for data in encoder.encode(group):
                    writer.add(next(ids), data + end)
        writer.close()
        return sum(size for _, size, _ in writer.entries) // 4

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files.write_files(ordered, folder, ".tokens.zst", write)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of all documents in a folder of token files.

    ``start`` counts the ids of all documents before; ``ids`` is binary,
    little-endian unsigned 32-bit integers.
    """
    # One row per file, so this window is small at any corpus size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.manifest(spark, folder).withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))

    def read(file: BinaryIO, row: dict) -> files.Batches:
        reader, start = SeekableReader(file), row["start"]
        for k in range(0, len(reader.doc_ids), 256):
            ids = reader.doc_ids[k : k + 256]
            data = [reader.frame(k + i) for i in range(len(ids))]
            starts = start + np.cumsum([0, *(len(d) // 4 for d in data)])
            start = int(starts[-1])
            columns = [pa.array(ids, pa.int64()), pa.array(starts[:-1], pa.int64()), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return files.read_files(placed, folder, read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write all documents as token files and report, from the files, each one's place, length and checksum."""
    spec = tokens.read_spec(tokens.tokenizer_file("byte_bpe_50k.json"))
    folder = folder or scratch_path(spark, "token-files")
    write_token_files(tables.read(spark, tables_dir, "documents"), spec, 0, folder)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
