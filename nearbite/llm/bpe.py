"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The usual encoder merges neighbouring symbols in order of rank until no merge
is left. Its result has a property that needs no merging to check: a sequence
of tokens is the encoding of a word exactly if every two neighbours are
*compatible*, that is, if no merge across their border would have come before
the merges that built them. Every prefix of a word has one encoding, so one
last token. Going left to right, an automaton of the vocabulary lists the tokens
that end at each position, and the one compatible with the last token of the
prefix before it is the answer for that prefix. Following these last tokens
back from the end gives the ids.
"""

from __future__ import annotations

import functools
import gc
import json
import re
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearbite.llm import tokens
from nearbite.llm.tables import read

_NEVER = 1 << 60
# Stands for the end of a word; no byte maps to it.
_END = "\n"
# Words and their encodings come from pieces of text, so most are met again soon.
_WORDS = 100_000
# Remembered compatibility answers and pieces of text per worker: bounds on memory, not on results.
_MEMORY = 400_000


class _Compatible(dict):
    """Whether token ``b`` may follow token ``a`` inside a word, keyed ``(a, b)`` and worked out on demand."""

    def __init__(self, made: dict[int, tuple[int, int, int]], ranks: dict[tuple[int, int], int]):
        super().__init__()
        self.made, self.ranks = made, ranks

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > _MEMORY:
            self.clear()
        answer = self[pair] = self.undisturbed(*pair, _NEVER)
        return answer

    def undisturbed(self, a: int, b: int, until: int) -> bool:
        """Go back in time from ``a`` and ``b``, side by side until merge ``until``, undoing the later merge first.

        At each moment the tokens at the border lasted until their own side's
        next merge. A merge across the border at an earlier rank would have won;
        among equal ranks the leftmost merge comes first.
        """
        a_until = b_until = until
        while True:
            across = self.ranks.get((a, b), _NEVER)
            if across < a_until and across <= b_until and across < until:
                return False
            a_made, b_made = self.made.get(a), self.made.get(b)
            if a_made is None and b_made is None:
                return True
            if b_made is None or (a_made is not None and a_made[2] > b_made[2]):
                _, a, a_until = a_made
            else:
                b, _, b_until = b_made


class PrefixEncoder:
    """Encodes and decodes like the ``tokenizers`` library with a word-end BPE file.

    Serves files with an end-of-word suffix, white space dropped and no decoder.
    The library's own normaliser and word splitter give the words, so both
    follow the same version of Unicode; the ids are worked out here.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        suffix = model["end_of_word_suffix"]
        if not suffix or parts["decoder"] or not tokens.cuts_at_space(spec):
            raise ValueError("this encoder needs a tokenizer with word ends, white space dropped and no decoder")
        vocab: dict[str, int] = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        made = {token: (a, b, rank) for rank, (a, b, token) in enumerate(merges)}
        self.follows = _Compatible(made, ranks)
        self.automaton = ahocorasick.Automaton()
        for text, token in vocab.items():
            if token not in made or self.follows.undisturbed(*made[token][:2], made[token][2]):
                text = text.removesuffix(suffix) + _END if text.endswith(suffix) else text
                self.automaton.add_word(text, (token, len(text)))
        self.automaton.make_automaton()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.cut_special = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})").split
        # Only the library's normaliser and word splitter are used, so it gets no vocabulary to keep in memory.
        library = Tokenizer.from_str(json.dumps(parts | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}))
        self.normalise = library.normalizer.normalize_str if library.normalizer else str
        self.split_words = library.pre_tokenizer.pre_tokenize_str
        self.word = functools.lru_cache(_WORDS)(self._word)
        self.shown = {token: text for text, token in [*vocab.items(), *self.special.items()]}
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> list[int]:
        """Ids of one word, given with a printable character for each byte."""
        text = word + _END
        last: list[int | None] = [None] * (len(text) + 1)
        back = [0] * (len(text) + 1)
        follows = self.follows
        for end, (token, size) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                start = end - size
                if not start or (last[start] is not None and follows[last[start], token]):
                    last[end], back[end] = token, start
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end = back[end]
        return ids[::-1]

    def piece(self, piece: str) -> list[int]:
        """Ids of text without inner white space."""
        ids: list[int] = []
        for part in self.cut_special(piece):
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids += [i for word, _ in self.split_words(self.normalise(part)) for i in self.word(word)]
        return ids

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        pieces = [tokens.visible_runs(text) for text in texts]
        for piece in set().union(*pieces) - self.known.keys():
            self.known[piece] = np.array(self.piece(piece), "<i4").tobytes()
        found = self.known.__getitem__
        encoded = [np.frombuffer(b"".join(map(found, part)), "<i4") for part in pieces]
        while len(self.known) > _MEMORY:  # the newest go: frequent pieces came early
            self.known.popitem()
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary writes them, joined by spaces; special ones included."""
        return " ".join(map(self.shown.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def prefix_encoder(spec: str) -> PrefixEncoder:
    """One encoder per worker process and tokenizer, kept between tasks."""
    return PrefixEncoder(spec)


def encode_and_decode(docs: DataFrame, spec: str, keep_encoder: bool = True) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the token ids of the whole text and the text they decode to.

    Null texts are read as empty and give no ids and an empty string. Rows keep
    their number, repeated ones too; other columns of ``docs`` are ignored.

    Workers keep their encoder for the next task, up to 300 MB each, also while they are idle or do
    other work. Without ``keep_encoder`` each task builds its own (about a second) and frees it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(spec) if keep_encoder else PrefixEncoder(spec)
        for batch in batches:
            at = 0
            for group in tokens.in_groups(text.as_py() for text in batch["text"]):
                ids = encoder.encode(group)
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype("i4")
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                decoded = pa.array([encoder.decode(i) for i in ids], pa.string())
                doc_ids = batch["doc_id"].slice(at, len(group))
                at += len(group)
                yield pa.RecordBatch.from_arrays([doc_ids, lists, decoded], ["doc_id", "ids", "decoded"])
        if not keep_encoder:
            del encoder
            gc.collect()  # the encoder refers to itself

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """Fixed-length proof of each document's ids and decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents and return the digests of both results."""
    spec = tokens.read_spec(tokens.tokenizer_file("word_bpe_49k.json"))
    return digests(encode_and_decode(read(spark, tables_dir, "documents"), spec))
