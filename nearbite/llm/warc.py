"""WARC archives compressed record by record with a dictionary of their own.

Pages of a crawl share most of their markup. A Zstandard dictionary trained on
archived payloads holds that shared part, so that every record can be a frame
of its own, readable alone, at nearly the size of one long stream. Each file
starts with a skippable frame that carries the dictionary, as the public
``.warc.zst`` format asks. Equal payloads are stored once, as a ``response``;
the other pages get ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import files, tables
from nearbite.session import scratch_path

# Marks the skippable frame that holds the dictionary of a .warc.zst file.
_DICTIONARY_FRAME = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:x-page:"

RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, payload_bytes, payload_digest, refers_to``; a revisit has no payload.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the smallest
    id keeps its payload and the others refer to it. Null html is an empty
    payload. Pages without an id refer to others but are referred to by none.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select(
        "page_id", "url", html.alias("payload"), F.octet_length(html).alias("payload_bytes"), F.sha1(html).alias("payload_digest")
    )
    keys = sized.where(F.col("payload_bytes") >= min_bytes).select("page_id", "payload_digest")
    first = keys.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"))
    # Only ids and digests meet by digest, where one payload may be most of the crawl; payloads move by page.
    revisits = (
        keys.distinct()
        .join(first, "payload_digest")
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull())
        .select(F.col("page_id").alias("id"), F.col("payload_digest").alias("digest"), "refers_to")
    )
    same = F.col("page_id").eqNullSafe(F.col("id")) & (F.col("payload_digest") == F.col("digest"))
    joined = sized.join(revisits.hint("shuffle_hash"), same, "left").drop("id", "digest")
    return joined.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))


def dictionary_samples(pages: DataFrame, samples: int = 1000, sample_chars: int = 8192) -> DataFrame:
    """``piece``: a part from anywhere in each of ``samples`` pages, both chosen by a hash of url and id.

    The hashes are chosen first, so that no more than ``samples`` pieces leave the executors.
    """
    hashed = pages.where("length(html) > 0").select(F.xxhash64("url", "page_id").alias("hash"), "html")
    last = hashed.select("hash").distinct().orderBy("hash").limit(samples).agg(F.max("hash")).first()[0]
    start = F.pmod("hash", F.greatest(F.length("html") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    chosen = hashed.where(F.col("hash") <= last).select("hash", F.col("html").substr(start, F.lit(sample_chars)).alias("piece"))
    return chosen.groupBy("hash").agg(F.min("piece").alias("piece")).select("piece")


def train_dictionary(pages: DataFrame, size: int = 65536) -> bytes:
    """A dictionary from pieces of pages; empty if they are too few to train on."""
    texts = [row[0].encode() for row in dictionary_samples(pages).collect()]
    try:
        return zstandard.train_dictionary(size, texts, k=1024, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(row: dict, date: str) -> bytes:
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    revisit = row["refers_to"] is not None
    payload = b"" if revisit else row["payload"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    url = re.sub(r"[^!-~]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), row["url"] or "")
    page = "none" if row["page_id"] is None else row["page_id"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD_ID}{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{_RECORD_ID}{row['refers_to']}>"} if revisit else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str | None = None) -> None:
    """Write a record for every row of ``pages`` as ``.warc.zst`` files. An empty table gives no files."""
    date = date or f"{datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    dictionary = train_dictionary(pages)

    def write(out: BinaryIO, batches: files.Batches) -> int:
        if dictionary:
            out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor, records = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True), 0
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch[name][k].as_py() for name in batch.schema.names}
                out.write(compressor.compress(_record(row, date)))
                records += 1
        return records

    files.write_files(with_revisits(pages, min_bytes), folder, ".warc.zst", write)


def records(file: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record of one archive."""
    magic, size = struct.unpack("<II", (file.read(8) + bytes(8))[:8])
    known = None
    if magic == _DICTIONARY_FRAME:
        known = zstandard.ZstdCompressionDict(file.read(size))
    else:
        file.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=known).stream_reader(file, read_across_frames=True))
    while stream.readline():
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        stream.read(4)
        block.readline()
        yield fields, _fields(block), block.read()


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record, with its ``payload`` unless told otherwise; a payload that fails its digest raises."""

    def page(field: str | None) -> int | None:
        value = (field or "").strip("<>").removeprefix(_RECORD_ID)
        return int(value) if value.lstrip("-").isdigit() else None

    def read(file: BinaryIO, row: dict) -> files.Batches:
        rows: list[dict] = []
        held = 0
        for fields, http, payload in records(file):
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if fields["WARC-Type"] == "response":
                found = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                if found != (digest, int(http["Content-Length"])):
                    raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
            rows.append(
                {
                    "page_id": page(fields["WARC-Record-ID"]),
                    "url": fields["WARC-Target-URI"],
                    "record_type": fields["WARC-Type"],
                    "refers_to": page(fields.get("WARC-Refers-To")),
                    "payload_bytes": int(http["Content-Length"]),
                    "payload_digest": digest,
                    **({"payload": payload if fields["WARC-Type"] == "response" else None} if payloads else {}),
                }
            )
            held += len(payload)
            if held > 8_000_000 or len(rows) >= 5000:
                yield pa.RecordBatch.from_pylist(rows, types)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, types)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = RECORD_SCHEMA + ", payload binary" * payloads
    types = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])
    return files.read_files(files.manifest(spark, folder), folder, read, schema)


def page_archives(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and report what the archives hold for each."""
    folder = folder or scratch_path(spark, "warc")
    write_archives(tables.read(spark, tables_dir, "pages"), folder)
    held = read_archives(spark, folder, payloads=False)
    return held.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
