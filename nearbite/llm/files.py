"""Folders of binary files that Spark tasks write and read, one file per partition.

A ``manifest`` folder lists the files of a finished write. Each attempt of a
task writes to a name of its own and only the attempt that Spark accepts gets
into the manifest, so lost executors and repeated tasks leave no doubled rows.
Folders may be in any store that both Spark and ``pyarrow.fs`` can open.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]
MANIFEST_SCHEMA = "part int, file string, size long"
_MANIFEST = pa.schema([("part", pa.int32()), ("file", pa.string()), ("size", pa.int64())])


def write_files(rows: DataFrame, folder: str, suffix: str, write: Callable[[BinaryIO, Batches], int]) -> None:
    """Write every non-empty partition of ``rows`` with ``write``, whose result is kept as the file's ``size``."""
    folder = folder.rstrip("/")

    def write_part(batches: Batches) -> Batches:
        batches = (batch for batch in batches if batch.num_rows)
        if (first := next(batches, None)) is None:
            return
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}{suffix}"
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            size = write(out, chain([first], batches))
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "size": size}], _MANIFEST)

    rows.mapInArrow(write_part, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder.rstrip('/')}/manifest")


def read_files(files: DataFrame, folder: str, read: Callable[[BinaryIO, dict], Batches], schema: str) -> DataFrame:
    """Rows that ``read`` yields for each file of ``files``, a task per file; it also gets the file's manifest row."""
    folder = folder.rstrip("/")

    def read_part(batches: Batches) -> Batches:
        store, path = FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{path}/{row['file']}") as file:
                yield from read(file, row)

    return files.repartition(max(1, files.count())).mapInArrow(read_part, schema)
