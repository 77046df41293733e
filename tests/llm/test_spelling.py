"""Spelling variants against brute force. All words here are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from nearbite.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_forms(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


def rows(df) -> list[tuple]:
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted(tuple(r[c] if r[c] is not None else ("" if c == "form" else 0) for c in columns) for r in df.collect())


@pytest.mark.parametrize("block_letters", [spelling.BLOCK_LETTERS, 300])
def test_near_words_equal_brute_force(spark, block_letters):
    rng = random.Random(11)
    counts = {"".join(rng.choices("abé", k=rng.randint(6, 9))): 5 ** rng.randint(1, 6) for _ in range(400)}
    # Most words share their first letters, so small blocks split that group.
    counts |= {"the" + "".join(rng.choices("abc", k=rng.randint(3, 5))): rng.randint(5, 9000) for _ in range(250)}
    counts |= {"x" * 300: 7, "x" * 301: 70, "ÿÿÿÿÿÿ": 5}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert rows(spelling.variant_forms(vocabulary, block_letters)) == expected_forms(counts)
    lonely = spark.createDataFrame([("unlike", 9), ("others", 5)], "word string, n long")
    assert rows(spelling.variant_forms(lonely)) == expected_forms({"unlike": 9, "others": 5})


def test_words_of_odd_texts(spark):
    rng = random.Random(12)
    vocabulary = ["Garden", "gardens", "ÉCLAIR×s", "naïveté", "under", "o'clock", "snowfall", "x" * 5000]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(40)] + [None, "", "1234 ¿?", "日本garden日", "ŵgarden"]
    table = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], None), (None, "gardens", None)]
    counts = Counter()
    for doc_id, text, _ in table:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            crc = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if crc % 7 else run[: crc % len(run)] + run[crc % len(run) + 1 :]] += 1
    docs = spark.createDataFrame(table, "doc_id long, text string, word string")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs, misprints=7).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert spelling.variant_forms(spelling.count_words(docs.limit(0))).count() == 0
