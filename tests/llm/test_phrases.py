"""Phrases against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from nearbite.llm import phrases


def expected(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            inside = (q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * candidates[q] >= 80 * a for q in inside):
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        ranked = sorted(scored)[:top]
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(ranked, 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(21)
    common = ["New", "york", "city", "hall", "of", "the", "é", "日本", "\x85", "a\xa0b", "x"]

    def text():
        gaps = rng.choices([" ", "  ", "\t", ". ", ",", "\n", "\r\n"], [20, 2, 2, 1, 1, 1, 1], k=80)
        return "".join(w + g for w, g in zip(rng.choices(common, [6, 6, 5, 4, 3, 3, 1, 1, 1, 1, 1], k=80), gaps, strict=True))

    rows = [(text(), rng.choice(["en", "fr", None])) for _ in range(60)]
    # One text alone makes a phrase frequent, which a sample without it can't propose.
    rows += [("only here we go " * 40, "en"), ("only here we go " * 40, "de"), (None, "fr"), ("", "xx"), ("one", "und"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, phrase string, n int")
    for sample in (1, 8, 1000):
        got = sorted(map(tuple, phrases.collocations(docs, min_count=10, top=40, sample=sample).collect()))
        assert got == expected(rows, 10, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrase_counts_travel_in_few_rows(spark):
    text = " ".join(f"w{k}" for k in range(3000))
    texts = spark.createDataFrame([("en", text), ("fr", text)], "lang string, text string").coalesce(1)
    every = spark.sparkContext.broadcast(b"\xff" * (1 << 24))
    # Two languages with phrases of one to four words in four parts, and the number of words of each.
    assert phrases._packed_counts(texts, 4, every).count() == 2 * (4 * 4 + 1)
    counted = phrases._counts(texts, 4, every)
    assert counted.count() == 2 * (1 + 3000 + 2999 + 2998 + 2997)
    assert {r["n"] for r in counted.where("words > 0").collect()} == {1}
