"""Spelling variants in a corpus: words one letter apart, and the frequent word each of them stands for.

Near words are found with full-text indexes of the vocabulary, in both
directions. One edit leaves either the first or the second half of a word intact.
So the intact half is matched exactly, from its end of the word inwards, and the
search goes on across the other half with one error to spend. Each step narrows
an interval of suffix ranks; words are never compared in pairs.

The vocabulary is spread over blocks of bounded size by the three letters at the
intact end, which near words share. A larger group of such words is cut into
several blocks, and every word is looked up in each of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import tables, words
from nearbite.session import freeze, scratch_path

MIN_LETTERS, MIN_COUNT = 6, 5
# A word's correct form is at least this many times as frequent.
FORM_RATIO = 5
# Letters in a block of the vocabulary, for each of which the index takes about 50 bytes.
BLOCK_LETTERS = 150_000
# Words looked up at the same time.
BATCH = 2_000
_SHARED = 3


class WordIndex:
    """Suffix ranks of distinct words, each ending in a delimiter, searched from the end of a word to its start.

    Equal suffixes rank in the order of their words, so the ranks of all suffixes
    that start with some text are an interval, and so are those of the same text
    with one more letter in front.
    """

    def __init__(self, vocabulary: list[str]):
        text = np.frombuffer("".join(w + "\0" for w in vocabulary).encode("utf-32-le"), "<u4")
        self.alphabet, codes = np.unique(text, return_inverse=True)
        ends = np.flatnonzero(codes == 0)
        lengths = np.diff(ends, prepend=-1)
        left = np.repeat(ends, lengths) - np.arange(len(codes))
        ranks, span = codes, 1
        while span < lengths.max():
            following = np.where(left >= span, ranks[np.minimum(np.arange(len(ranks)) + span, len(ranks) - 1)] + 1, 0)
            ranks = np.unique(ranks * (len(codes) + 1) + following, return_inverse=True)[1]
            span *= 2
        order = np.argsort(ranks, kind="stable")
        before = np.where(order == 0, 0, codes[order - 1])
        self.size = len(codes)
        self.steps = np.sort(before * self.size + np.arange(self.size))
        self.whole = np.repeat(np.arange(len(ends)), lengths)[order[before == 0]]
        self.delimited = len(ends)

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals with one more letter in front; empty ones have equal ends."""
        base = letters * self.size
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def near(self, queries: list[str], intact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, word)`` one edit apart whose last ``intact`` letters are equal; each pair once."""
        lengths = np.fromiter(map(len, queries), np.int64, len(queries))
        letters = np.zeros((len(queries), lengths.max()), np.int64)
        text = np.frombuffer("".join(queries).encode("utf-32-le"), "<u4")
        codes = np.minimum(np.searchsorted(self.alphabet, text), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[codes] == text, codes, len(self.alphabet))  # a letter that no word has
        letters[np.arange(letters.shape[1]) < lengths[:, None]] = codes

        # States are columns: query, letters of it still to match, and the interval of ranks.
        def live(query, left, low, high):
            return np.stack([query, left, low, high])[:, high > low]

        def match(states):
            query, left, low, high = states
            return live(query, left - 1, *self.extend(letters[query, left - 1], low, high))

        everything = np.arange(len(queries))
        exact = live(everything, lengths, np.zeros_like(lengths), np.full_like(lengths, self.delimited))
        changed = np.empty((4, 0), np.int64)
        found = []
        while exact.size or changed.size:
            tolerant = exact[:, exact[1] <= (lengths - intact)[exact[0]]]
            query, left, low, high = np.repeat(tolerant, len(self.alphabet) - 1, axis=1)
            letter = np.tile(np.arange(1, len(self.alphabet)), tolerant.shape[1])
            bounds = self.extend(letter, low, high)
            added = live(query, left, *bounds)
            other = (left > 0) & (letters[query, left - 1] != letter)
            replaced = live(query[other], left[other] - 1, bounds[0][other], bounds[1][other])
            missing = tolerant[:, tolerant[1] > 0] - np.array([[0], [1], [0], [0]])
            changed = np.concatenate([match(changed[:, changed[1] > 0]), added, replaced, missing], axis=1)
            query, left, low, high = changed
            done = left == 0
            first, last = self.extend(np.zeros_like(low[done]), low[done], high[done])
            found.append(np.stack([query[done], first])[:, last > first])
            exact = match(exact[:, exact[1] > 0])
        pairs = np.concatenate(found, axis=1)
        pairs = np.unique(pairs[0] * self.delimited + pairs[1])
        return pairs // self.delimited, self.whole[pairs % self.delimited]


_FOUND = pa.schema({"word": pa.string(), "n_near": pa.int64(), "near": pa.string(), "near_n": pa.int64()})


def _near_in_block(cell: pa.Table) -> pa.Table:
    """Per looked-up word of a block: how many stored words are near, and the best of them."""
    block, out = cell.to_pandas(), [_FOUND.empty_table()]
    stored, asked = block[block["stored"]], block[~block["stored"]]
    if len(stored) and len(asked):
        forwards = bool(block["forwards"].iloc[0])
        turn = (lambda w: w[::-1]) if forwards else (lambda w: w)
        index = WordIndex([turn(w) for w in stored["word"]])
        names, counts = stored["word"].to_numpy(object), stored["n"].to_numpy()
        asked = asked.iloc[asked["word"].str.len().argsort(kind="stable")]
        for at in range(0, len(asked), BATCH):
            part = asked["word"].iloc[at : at + BATCH].to_numpy(object)
            halves = np.array([len(w) // 2 if forwards else len(w) - len(w) // 2 for w in part])
            query, word = index.near([turn(w) for w in part], halves)
            pairs = pd.DataFrame({"word": part[query], "near": names[word], "near_n": counts[word]})
            if not forwards:  # pairs with equal first halves are found forwards
                differ = [v[: len(w) // 2] != w[: len(w) // 2] for w, v in zip(pairs["word"], pairs["near"], strict=True)]
                pairs = pairs[np.array(differ, bool)]
            best = pairs.sort_values(["near_n", "near"], ascending=[False, True]).groupby("word", as_index=False)
            found = best.agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first"))
            out.append(pa.Table.from_pandas(found, _FOUND, preserve_index=False))
    return pa.concat_tables(out)


def near_words(vocabulary: DataFrame, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """``word, n_near, near, near_n``: how many words are one edit away, and the most frequent of them.

    ``vocabulary`` has distinct words ``word`` of at least six code points and their
    counts ``n``. Ties go to the smaller word. Words without near ones give no row.
    """
    letters = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    groups = letters // block_letters + 1
    ends = F.explode(F.array(F.lit(True), F.lit(False))).alias("forwards")
    shared = F.when(F.col("forwards"), F.substring("word", 1, _SHARED)).otherwise(F.substring("word", -_SHARED, _SHARED))
    keyed = vocabulary.select("word", "n", ends).withColumn("bucket", F.pmod(F.xxhash64(shared), F.lit(groups)))
    sizes = keyed.groupBy("forwards", "bucket").agg(F.ceil(F.sum(F.length("word")) / block_letters).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    placed = keyed.join(sizes, ["forwards", "bucket"]).withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Block r of the stored words meets block c of the looked-up ones, for all r and c of a bucket.
    cells = placed.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("stored")).select(
        "forwards", "bucket", "word", "n", "stored",
        F.when(F.col("stored"), F.col("own")).otherwise(F.col("other")).alias("row"),
        F.when(F.col("stored"), F.col("other")).otherwise(F.col("own")).alias("column"),
    )
    found = cells.groupBy("forwards", "bucket", "row", "column").applyInArrow(
        _near_in_block, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best")
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.least")).alias("near_n"))


def variant_forms(vocabulary: DataFrame, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``vocabulary`` (see :func:`near_words`).

    ``form`` is the most frequent near word if it is at least five times as
    frequent, else null; ``root`` is the last word that a chain of forms leads to.
    """
    found = vocabulary.join(near_words(vocabulary, block_letters), "word", "left")
    fits = F.col("near_n") >= FORM_RATIO * F.col("n")
    forms = freeze(found.select(
        "word", F.when(fits, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("near_n")).alias("form_n"),
    ))
    # Counts grow at least fivefold along a chain, so few doublings reach its end.
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = freeze(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of the letters A-Z, a-z and U+00C0 to U+00FF, which UTF-8 writes as 0xC3 and another byte."""
    inside = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z")) & (data < 128) | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    return inside


def count_words(docs: DataFrame, misprints: int | None = None) -> DataFrame:
    """``word, n``: words of at least six letters with at least five occurrences in ``text``.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.
    Null texts hold none. With ``misprints``, about one in so many words loses a
    letter before it is counted, chosen by a checksum of ``doc_id`` and the word:
    known misspellings to measure a correction by.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [b"%d:" % i if i is not None else b":" for i in batch["doc_id"].to_pylist()]
            for first, data, texts in words.groups(batch["text"]):
                data = words.LOWER[data]
                starts, codes, vocabulary = words.cut(data, _letters(data), texts)
                names = vocabulary.to_pylist()
                counts = dict(enumerate(np.bincount(codes, minlength=len(names)).tolist()))
                changed: dict[str, int] = {}
                if misprints:
                    seeds = [zlib.crc32(i) for i in ids[first : first + len(texts) - 1]]
                    rows = np.searchsorted(texts, starts, "right") - 1
                    raw = [name.encode() for name in names]
                    for row, code in zip(rows.tolist(), codes.tolist(), strict=True):
                        if not (crc := zlib.crc32(raw[code], seeds[row])) % misprints:
                            word, counts[code] = names[code], counts[code] - 1
                            gone = crc % len(word)
                            word = word[:gone] + word[gone + 1 :]
                            changed[word] = changed.get(word, 0) + 1
                kept = [(names[c], n) for c, n in counts.items() if n and len(names[c]) >= MIN_LETTERS]
                kept += [(w, n) for w, n in changed.items() if len(w) >= MIN_LETTERS]
                columns = zip(*kept, strict=True) if kept else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()), strict=True)], ["word", "n"])

    found = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with their frequent forms, one in 199 words misprinted on purpose."""
    path = scratch_path(spark, "vocabulary")
    count_words(tables.read(spark, tables_dir, "documents"), misprints=199).write.parquet(path)
    return variant_forms(spark.read.parquet(path))
