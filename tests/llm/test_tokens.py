"""Token operators against the tokenizers library. All texts here are made up for the tests."""

from __future__ import annotations

import gc
import hashlib
import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearbite.llm import bpe, token_counts, token_files, tokens

SCHEMA = "doc_id long, text string, n_tokens string, ids string"
LONG = "unbroken" * 3000 + " " + "many words " * 5000
TEXTS = ["", None, "Hello, world!", "Hello, world!", "a  b \n\n c\t", "it's <|endoftext|> <|ENDOFTEXT|>", "ΣΑΣ İé é 日本 🙂\x1c!", LONG]


def rows():
    return [(i, t, "clash", None) for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], None, None), (None, "no id", None, None)]


def library(name):
    return Tokenizer.from_file(tokens.tokenizer_file(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_equal_whole_texts(name):
    rng = random.Random(5)
    letters = "aabcthe's remld12 \n\t.,!?<>|/éß日Σ🙂́\xa0\x1c"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)] + [t or "" for t in TEXTS]
    encoder = tokens.PieceEncoder(tokens.read_spec(tokens.tokenizer_file(name)), memory_pieces=50)
    expected = [np.array(e.ids, "<u4").tobytes() for e in library(name).encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts[:1500]) + encoder.encode(texts[1500:]) == expected


class CountingTokenizer:
    def __init__(self, tokenizer):
        self.tokenizer, self.strings = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.strings += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_pieces_are_encoded_together():
    encoder = tokens.PieceEncoder(tokens.read_spec(tokens.tokenizer_file("byte_bpe_50k.json")))
    encoder.tokenizer = CountingTokenizer(encoder.tokenizer)
    text = " ".join(f"wörd{k}" for k in range(2000)) + " \n"
    assert encoder.encode([text]) == [np.array(library("byte_bpe_50k.json").encode(text).ids, "<u4").tobytes()]
    assert encoder.tokenizer.strings < 100


def test_pieces_with_bytes_outside_the_vocabulary_equal_whole_texts():
    parts = json.loads(tokens.read_spec(tokens.tokenizer_file("byte_bpe_50k.json")))
    vocab = {text: token for text, token in parts["model"]["vocab"].items() if len(text) == 1 and text != "q"}
    spec = json.dumps(parts | {"model": parts["model"] | {"vocab": vocab, "merges": []}})
    text = "a quick brown q qq fox"
    expected = Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
    assert tokens.PieceEncoder(spec).encode([text]) == [np.array(expected, "<u4").tobytes()]


def test_encoder_is_freed_when_a_task_ends(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda docs, run, schema: tasks.append(run))
    spec = tokens.read_spec(tokens.tokenizer_file("word_bpe_49k.json"))
    bpe.encode_and_decode(spark.createDataFrame(rows(), SCHEMA), spec, keep_encoder=False)

    def encoders():
        return sum(type(o) is bpe.PrefixEncoder for o in gc.get_objects())

    gc.collect()
    before = encoders()
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["some words", None]})
    assert sum(len(out) for out in tasks[0](iter([batch]))) == 2
    assert encoders() == before


def test_prefix_encoding_equals_library():
    rng = random.Random(6)
    texts = ["".join(rng.choices("aabehistn'1 .!é", k=rng.randint(0, 80))) for _ in range(3000)] + ["ha" * 3000] + [t or "" for t in TEXTS]
    name = "word_bpe_49k.json"
    encoder, expected = bpe.PrefixEncoder(tokens.read_spec(tokens.tokenizer_file(name))), library(name)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        wanted = expected.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == wanted
        assert encoder.decode(ids) == expected.decode(wanted, skip_special_tokens=False)


def test_encode_and_decode_keeps_every_row(spark):
    spec = tokens.read_spec(tokens.tokenizer_file("word_bpe_49k.json"))
    got = bpe.digests(bpe.encode_and_decode(spark.createDataFrame(rows(), SCHEMA), spec)).collect()
    model = library("word_bpe_49k.json")
    expected = []
    for doc_id, text, *_ in rows():
        ids = model.encode(text or "", add_special_tokens=False).ids
        decoded = model.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded))))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert bpe.encode_and_decode(spark.createDataFrame([], SCHEMA), spec).count() == 0


def test_counts_come_from_the_cache(spark, scratch_dir):
    spec, cache = tokens.read_spec(tokens.tokenizer_file("word_bpe_49k.json")), os.path.join(scratch_dir, "cache")
    docs = spark.createDataFrame(rows(), SCHEMA)
    model = library("word_bpe_49k.json")
    expected = [(i, len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows()]
    for _ in range(2):
        counted = token_counts.count_tokens(docs, spec, cache, token_counts.single_spaces)
        assert sorted(map(tuple, counted.collect()), key=str) == sorted(expected, key=str)
        stored = spark.read.parquet(cache)
        assert stored.count() == len({t or "" for _, t, *_ in rows()})
    assert token_counts.count_tokens(docs.limit(0), spec, os.path.join(scratch_dir, "none")).count() == 0


def test_token_files_round_trip(spark, scratch_dir):
    spec, folder = tokens.read_spec(tokens.tokenizer_file("byte_bpe_50k.json")), os.path.join(scratch_dir, "files")
    token_files.write_token_files(spark.createDataFrame(rows(), SCHEMA), spec, 0, folder)
    got = token_files.read_token_files(spark, folder).select("doc_id", "start", F.crc32("ids")).collect()
    model, start, expected = library("byte_bpe_50k.json"), 0, []
    for doc_id, text, *_ in sorted(rows(), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_reader_opens_only_requested_frames_and_notices_damage(scratch_dir):
    path = os.path.join(scratch_dir, "one.zst")
    data = [np.arange(k, k + 50, dtype="<u4").tobytes() for k in range(100)]
    with open(path, "wb") as out:
        writer = token_files.SeekableWriter(out)
        for k, ids in enumerate(data):
            writer.add(k, ids)
        writer.close()
    raw = bytearray(open(path, "rb").read())
    raw[int(writer.entries[0][0]) // 2] ^= 0xFF  # damages the first document only
    with open(path, "wb") as out:
        out.write(raw)
    with LocalFileSystem().open_input_file(path) as file:
        reader = token_files.SeekableReader(file)
        assert dict(reader.find([7, 99, 1000])) == {7: data[7], 99: data[99]}
        with pytest.raises(Exception):
            reader.frame(0)


def test_empty_table_gives_no_token_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "empty")
    spec = tokens.read_spec(tokens.tokenizer_file("byte_bpe_50k.json"))
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), spec, 0, folder)
    assert token_files.read_token_files(spark, folder).count() == 0
