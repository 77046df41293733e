"""Toxicity by compression: text is toxic if toxic text helps to compress it.

Two Zstandard dictionaries are trained, one on ordinary documents and one on
the passages of toxic documents that ordinary ones hardly contain. Every
window of a text is compressed with both. Windows that the toxic dictionary
makes clearly shorter are evidence, and a logistic curve fitted on labelled
documents that the dictionaries never saw turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import tables

WINDOW, STEP = 32, 16
_GRAM = 6
_words = re.compile(r"\w+").findall


def plain(text: str | None) -> str:
    """Lower-case words between single spaces."""
    return f" {' '.join(_words((text or '').lower()))} "


@dataclass(frozen=True)
class CompressionModel:
    """Both dictionaries and the weights of the logistic curve; without toxic examples every score is 0."""

    toxic: bytes = b""
    ordinary: bytes = b""
    centre: Sequence[float] = ()
    scale: Sequence[float] = ()
    weights: Sequence[float] = ()
    _ready: dict = field(default_factory=dict, compare=False, repr=False)

    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        if not self._ready:
            for name in ("ordinary", "toxic"):
                known = zstandard.ZstdCompressionDict(getattr(self, name), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=3)
                self._ready[name] = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)
        return self._ready["ordinary"], self._ready["toxic"]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ready": {}}

    def evidence(self, text: str | None) -> list[float]:
        """What the toxic dictionary saves over all windows: the most, the two best, the share and the total above two bytes."""
        ordinary, toxic = (c.compress for c in self._compressors())
        data = plain(text).encode()
        windows = [data[k : k + WINDOW] for k in range(0, max(1, len(data) - STEP), STEP)]
        # What the ordinary dictionary saves is no evidence: ordinary text counts like text that neither helps.
        saved = np.maximum([len(ordinary(w)) - len(toxic(w)) for w in windows], 0)
        clear = np.maximum(saved - 2, 0)
        best = np.sort(saved)[-2:]
        return [float(best[-1]), float(best.sum()), float(np.log1p(100 * clear.mean())), float(np.log1p(clear.sum()))]

    def score(self, evidence: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.zeros(len(evidence))
        x = np.column_stack([(evidence - self.centre) / self.scale, np.ones(len(evidence))])
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30)))


def train_dictionaries(toxic: list[str], ordinary: list[str], size: int = 4096) -> CompressionModel:
    """Dictionaries from plain texts.

    Letter runs that are over ten times as frequent in toxic documents as in
    ordinary ones tell them apart. The toxic dictionary holds the shortest passages
    made of such runs, each run once and the most frequent last, where references
    to them are shortest. The ordinary one is Zstandard's own choice from ordinary text.
    """
    toxic_in, ordinary_in = (Counter(g for t in texts for g in {*_grams(t)}) for texts in (toxic, ordinary))
    telling = {
        gram
        for gram, n in toxic_in.items()
        if n >= min(4, len(toxic)) and n / len(toxic) > 10 * (ordinary_in[gram] + 0.5) / max(1, len(ordinary))
    }
    shortest: dict[str, str] = {}
    for passage in sorted({p for t in toxic for p in _passages(t, telling)}, key=lambda p: (-len(p), p)):
        shortest |= dict.fromkeys(_grams(passage), passage)
    held: set[str] = set()
    chosen: list[str] = []
    for gram in sorted(telling, key=lambda g: (-toxic_in[g], g)):
        if gram not in held:
            chosen.append(shortest[gram])
            held |= {*_grams(shortest[gram])}
    if not chosen:
        return CompressionModel()
    return CompressionModel("".join(reversed(chosen)).encode()[-size:], _dictionary([_spread(t) for t in ordinary], size))


def _spread(text: str, pieces: int = 10, length: int = 300) -> str:
    """The text, or if it is longer than that many pieces, pieces at even distances from its start to its end."""
    if len(text) <= pieces * length:
        return text
    starts = (k * (len(text) - length) // (pieces - 1) for k in range(pieces))
    return " ".join(text[start : start + length] for start in starts)


def _grams(text: str) -> Iterator[str]:
    return (text[k : k + _GRAM] for k in range(len(text) - _GRAM + 1))


def _passages(text: str, telling: set[str]) -> list[str]:
    keep = bytearray(len(text))
    for k, gram in enumerate(_grams(text)):
        if gram in telling:
            keep[k : k + _GRAM] = b"\1" * _GRAM
    return [text[m.start() : m.end()] for m in re.finditer(b"\1+", keep)]


def _dictionary(texts: list[str], size: int) -> bytes:
    samples = [t.encode() for t in texts]
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=6).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to choose from: the text itself serves
        return b"".join(samples)[-size:].rjust(8, b" ")


def calibrate(model: CompressionModel, evidence: np.ndarray, toxic: np.ndarray) -> CompressionModel:
    """Fit the logistic curve by Newton's method with a small penalty; classes keep their natural shares.

    More evidence never lowers a score: measures that would do so are left out.
    """
    if not model.toxic or len(set(toxic.tolist())) < 2:
        return CompressionModel()
    centre, scale = evidence.mean(axis=0), evidence.std(axis=0) + 1e-9
    x = np.column_stack([(evidence - centre) / scale, np.ones(len(evidence))])
    used = np.ones(x.shape[1], bool)
    while True:
        part, w = x[:, used], np.zeros(used.sum())
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            w += np.linalg.solve((part * (p * (1 - p))[:, None]).T @ part + np.eye(len(w)), part.T @ (toxic - p) - w)
        weights = np.zeros(x.shape[1])
        weights[used] = w
        if (weights[:-1] >= 0).all():
            return CompressionModel(model.toxic, model.ordinary, centre.tolist(), scale.tolist(), weights.tolist())
        used[:-1] &= weights[:-1] > 0


def fit(docs: DataFrame, labels: DataFrame, learnable: Column, per_class: int = 1500) -> CompressionModel:
    """Learn from labelled documents for which ``learnable`` (over ``doc_id``) holds.

    Up to ``per_class`` toxic and twice as many ordinary documents, taken in order
    of a hash of their ids, train the dictionaries; as many documents again, in
    their natural mix, fit the curve. Null labels teach nothing. If a document
    is labelled both ways it counts as toxic.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learnable)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("order", F.xxhash64("doc_id"))
    train = F.pmod("order", F.lit(4)) != 0
    chosen = [
        known.where(train & (F.col("toxic") == 1)).orderBy("order").limit(per_class),
        known.where(train & (F.col("toxic") == 0)).orderBy("order").limit(2 * per_class),
        known.where(~train).orderBy("order").limit(3 * per_class).withColumn("toxic", F.col("toxic") + 2),
    ]
    # At most six times per_class rows, whatever the size of the tables.
    sample = F.broadcast(chosen[0].union(chosen[1]).union(chosen[2]).select("doc_id", F.col("toxic").alias("role")))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("role", "text").collect()
    texts = {role: [plain(row["text"]) for row in rows if row["role"] == role] for role in range(4)}
    if not texts[1]:
        return CompressionModel()
    model = train_dictionaries(texts[1], texts[0])
    if not model.toxic:
        return model
    held = [(model.evidence(t), role - 2) for role in (2, 3) for t in texts[role]]
    return calibrate(model, np.array([e for e, _ in held]).reshape(-1, 4), np.array([t for _, t in held]))


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """All columns of ``docs`` with ``toxicity`` (0 to 1) last, replacing a column of that name.

    Null and empty texts have no evidence and get the score of a text without any.
    """
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = np.array([model.evidence(t.as_py()) for t in batch["text"]]).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(evidence))], [*batch.schema.names, "toxicity"])

    kinds = ", ".join([*(f"`{name}` {kind}" for name, kind in docs.dtypes), "toxicity double"])
    return docs.mapInArrow(run, kinds)


def fold(doc_id: Column) -> Column:
    """One of five folds by the CRC-32 of the id as text; fold 0 is never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; ``held_out`` marks those whose labels the model could not learn from."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, tables.read(spark, tables_dir, "labels"), fold(F.col("doc_id")) != 0)
    scored = score(docs, model)
    return scored.select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
