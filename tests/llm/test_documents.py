"""Document operators against brute force. Texts, insults and identifiers here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nearbite.llm import decontaminate, line_dedup, near_dup, personal_data, toxicity, warc

SCHEMA = "doc_id long, text string, node string, digest string, removed_lines string"
rng = random.Random(3)
VOCABULARY = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]


def words(n):
    return " ".join(rng.choices(VOCABULARY, k=n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", None) for i, t in rows], SCHEMA)


def edited(text, n):
    parts = text.split()
    for k in rng.sample(range(len(parts)), n):
        parts[k] = "edited"
    return " ".join(parts)


def test_near_duplicates_match_brute_force(spark):
    base = [words(60) for _ in range(6)]
    texts = [edited(rng.choice(base), rng.randint(0, 4)) for _ in range(150)] + [words(40) for _ in range(30)]
    rows = [*enumerate(texts, 10), (1, None), (2, ""), (3, " \n"), (4, "two words"), (5, "Two  words"), (10, texts[0]), (None, texts[1])]
    rows.append((6, words(30_000)))
    got = near_dup.near_duplicates(frame(spark, rows), size=3, percent=70).collect()
    sets = [set(near_dup.shingles(t, 3).tolist()) for _, t in rows]
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= 70 * len(x | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    expected = [(i, len(s), least.get(g), least.get(g) == i) for (i, _), s, g in zip(rows, sets, group, strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert near_dup.near_duplicates(frame(spark, []).limit(0)).count() == 0


def test_line_dedup_matches_brute_force(spark):
    lines = [words(n) for n in (3, 5, 8, 12, 12, 30)]
    rows = [(k, "\n".join(rng.choice([*lines, "", words(6)]) for _ in range(rng.randint(1, 12)))) for k in range(120)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, words(30_000)), (204, rows[0][1])]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(frame(spark, rows), min_words=20).collect()}
    first, expected = {}, {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        at = [0]
        for line in lines:
            at.append(at[-1] + len(line.split()))
        found, gone, inside = (text or "").split(), set(), set()
        for start in range(len(found) - 19):
            origin = first.setdefault(tuple(found[start : start + 20]), (doc_id, start))
            if origin[0] != doc_id or start >= origin[1] + 20:
                gone.update(range(start, start + 20))
                inside.update(range(start + 1, start + 20))
        kept = [line for k, line in enumerate(lines) if (not gone >= {*range(at[k], at[k + 1])} if line.strip() else at[k] not in inside)]
        expected[doc_id] = text and "\n".join(kept)
    assert got == expected
    assert line_dedup.remove_repeated_lines(frame(spark, []).limit(0)).count() == 0


def test_first_occurrence_of_a_self_repeating_passage_stays(spark):
    line = "ten words of a line that comes eight times over"
    rows = [(1, "start " + "na " * 60 + "end"), (2, "\n".join([line] * 8)), (3, "go " * 120), (4, "\n".join([line] * 8))]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: rows[1][1], 3: "go " * 49 + "go", 4: ""}


def test_benchmark_passages_are_found_despite_exchanged_words(spark):
    items = [words(30) for _ in range(5)]
    changed = items[1].split()
    changed[10] = changed[20] = "exchanged"
    inserted = items[2].split()
    inserted[10:10], inserted[21:21] = ["one"], ["more"]
    thirds = [w if k % 3 else "exchanged" for k, w in enumerate(items[3].split())]
    rows = [(k, words(200)) for k in range(20)]
    rows += [(50, f"{words(50)} {items[0].upper()}, {words(9)}"), (51, f"{words(5)} {' '.join(changed)}"), (52, None), (53, ""), (50, words(20))]
    rows += [(54, f"{words(40)} {' '.join(inserted)} {words(5)}"), (55, f"{words(7)} {' '.join(thirds)}"), (56, " ".join(items[4].split()[:12]))]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (8, "too short"), (7, items[0])], "item_id long, text string")
    found = decontaminate.contaminated(frame(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(50, 0), (51, 1), (54, 2), (55, 3)}
    clean = decontaminate.without_contaminated(frame(spark, rows), benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [*range(20), 50, 52, 53, 56]
    assert decontaminate.contaminated(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_formats_of_personal_data(spark):
    texts = [
        "mail a.b@x-y.example.com_c@d.example, ip 10.0.0.255 1.2.3.256 00001.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111 4111-1111-1111-1112, phone +1 (555) 010-0100 +12 +1234567890123456",
        "é🙂 +1 (555) 010-0100 x@y.example",
        "1" * 50_000 + "@" + "a" * 50_000,
    ]
    rows = [*enumerate(texts), (9, None), (8, ""), (0, texts[0])]
    got = personal_data.personal_data(frame(spark, rows)).collect()
    found = {(r["doc_id"], texts[r["doc_id"]][s["start"] : s["end"]]) for r in got for s in r["base"]}
    assert len(got) == len(rows)
    assert found == {
        (0, "a.b@x-y.example.com"), (0, "_c@d.example"), (0, "10.0.0.255"), (0, "00001.2.3.4"), (0, "5.6.7.8"),
        (1, "+1 (555) 010-0100"), (2, "+1 (555) 010-0100"), (2, "x@y.example"),
    }  # the two cards stand too close: together they are one run of 32 digits


def test_contexts_reveal_identifiers_in_unknown_formats(spark):
    cards = ["4111111111111111", "5500000000000004", "4012888888881881", "6011000000000004", "4222222222222220", "4000000000000002", "5105105105105100", "4242424242424242"]
    rows = [(10 + k, f"{words(5)} card number {c} {words(4)}") for k, c in enumerate(cards)]
    rows += [(50, f"{words(5)} card number AB12-9876-XZ, {words(4)}"), (51, f"{words(5)} version AB12-9876-QQ {words(4)}")]
    texts = dict(rows)
    spans = personal_data.personal_data(frame(spark, rows)).where("size(spans) > size(base)").collect()
    assert [(r["doc_id"], [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]]) for r in spans] == [(50, ["AB12-9876-XZ"])]


def test_toxicity_separates_held_out_documents(spark):
    insults = ["blockhead", "nitwit", "dunderpate", "numbskull"]
    rows, labels = [], []
    for k in range(600):
        toxic = k % 3 == 0
        text = words(80).split()
        for at in range(0, 80, 20) if toxic else ():
            text[at] = rng.choice(insults)
        rows.append((k, " ".join(text)))
        labels.append((k, int(toxic)))
    rows += [(900, None), (901, ""), (0, rows[0][1])]
    docs, marks = frame(spark, rows), spark.createDataFrame([*labels, (None, 1), (901, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks, _learnable())
    scored = toxicity.score(docs, model).select("doc_id", "toxicity").collect()
    assert len(scored) == len(rows) and all(0 <= r["toxicity"] <= 1 for r in scored)
    held = {r["doc_id"]: r["toxicity"] >= 0.5 for r in scored if r["doc_id"] in {k for k, _ in labels} and r["doc_id"] % 7 == 0}
    assert sum(held[k] == bool(dict(labels)[k]) for k in held) >= 0.85 * len(held)
    assert not any(r["toxicity"] >= 0.5 for r in scored if r["doc_id"] in (900, 901))
    ordinary = sorted(r["toxicity"] for r in scored if r["doc_id"] in {k for k, toxic in labels if not toxic})
    bare = frame(spark, [(0, None), (1, ""), (2, "12 345 " * 50), (3, "日本語の文章 " * 20)])
    assert max(r["toxicity"] for r in toxicity.score(bare, model).collect()) <= ordinary[len(ordinary) // 2]
    unlabelled = toxicity.fit(docs, marks.limit(0), _learnable())
    assert {r["toxicity"] for r in toxicity.score(docs, unlabelled).collect()} == {0.0}


def _learnable():
    return F.col("doc_id") % 7 != 0


def test_archives_hold_every_page_and_each_payload_once(spark, scratch_dir):
    html = [f"<html><body>{words(60)}</body></html>" for _ in range(40)]
    pages = [(k, f"http://example.com/ü {k}\n", html[k % 30]) for k in range(60)]
    pages += [(70, None, None), (71, "http://example.com", ""), (None, "http://example.com", html[0]), (5, pages[5][1], pages[5][2])]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string")
    warc.write_archives(table, f"{scratch_dir}/warc")
    got = warc.read_archives(spark, f"{scratch_dir}/warc").collect()
    kept = {r["page_id"]: r["payload"].decode() for r in got if r["record_type"] == "response"}
    first = {}
    for page_id, _, text in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        first.setdefault(text or "", page_id)
    assert kept == {page_id: text for text, page_id in first.items()}
    assert sorted((str(r["page_id"]), r["refers_to"]) for r in got if r["record_type"] == "revisit") == sorted(
        (str(i), first[t or ""]) for i, _, t in pages if first[t or ""] != i
    )
    assert all(re.fullmatch("[A-Z2-7]{32}", r["payload_digest"]) for r in got)
    warc.write_archives(table.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("text", ["", "one", "one two", "one two three", "a b c a b c"])
def test_shingles_of_short_texts(text):
    n = len(text.split())
    runs = {tuple(text.split()[k : k + 3]) for k in range(max(1, n - 2))} if n else set()
    assert len(near_dup.shingles(text, 3)) == len(runs)


def test_passages_inside_longer_lines_are_deleted(spark):
    passage = words(60)
    first, second = passage[: passage.index(" ", 150)], passage[passage.index(" ", 150) + 1 :]
    rows = [
        (1, f"{words(30)} {passage} {words(30)}"),
        (2, f"own start {passage} own end\nnext line"),
        (3, f"third {first}\n\n{second} ending"),
        (4, f"own line\n{passage}"),
        (5, f"fifth {' '.join(passage.split()[:49])} last"),
    ]
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {
        1: (rows[0][1], None), 2: ("own start own end\nnext line", [0]), 3: ("third\nending", [0, 1, 2]),
        4: ("own line", [1]), 5: (rows[4][1], None),
    }


def test_identifiers_with_blanks_or_without_digits_teach_contexts(spark):
    phones = [f"+1 (555) 010-01{k}" for k in range(10, 22)]
    mails = [f"{name}@mail.example" for name in VOCABULARY[:12]]
    rows = [(k, f"{words(5)} 77 please call {p} {words(4)}") for k, p in enumerate(phones)]
    rows += [(20 + k, f"{words(5)} {m}, wrote this {words(4)}") for k, m in enumerate(mails)]
    rows += [(50, f"{words(5)} please call EXT-9876-XZ {words(4)}"), (51, f"{words(5)} user-48151623 wrote this {words(4)}")]
    texts = dict(rows)
    spans = personal_data.personal_data(frame(spark, rows)).where("size(spans) > size(base)").collect()
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in spans}
    assert found == {50: [("phone", "EXT-9876-XZ")], 51: [("email", "user-48151623")]}


def test_pipeline_tells_documents_with_one_id_apart(spark):
    text, other, third = words(100), words(100), words(100)
    rows = [(1, text), (2, f"{text} more"), (2, other), (None, f"{text} again"), (None, third), (3, words(90)), (4, None)]
    rows += [rows[5], rows[5]]
    kept = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[5], rows[6]], key=str)


def test_contexts_reveal_identifiers_with_blanks_and_without_digits(spark):
    # Phone numbers and names made up for the test.
    own = random.Random(8)
    filler = lambda n: " ".join(own.choices(VOCABULARY, k=n))
    rows = [(k, f"{filler(5)} please call +1 555 010 {1000 + k} {filler(4)}") for k in range(40)]
    hidden = {50: "(555) 010 0177", 51: "operator.jane", 52: "x98765"}
    rows += [(k, f"{filler(5)} please call {value}, {filler(4)}") for k, value in hidden.items()]
    rows += [(60, f"{filler(5)} in version 3.10.2-rc4 {filler(4)}"), (61, f"{filler(4)} please call me back"), (62, "first.part of 12 345 678")]
    texts = dict(rows)
    spans = personal_data.personal_data(frame(spark, rows)).where("size(spans) > size(base)").collect()
    assert {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]] for r in spans} == {k: [v] for k, v in hidden.items()}


def test_formats_match_plain_patterns(spark):
    own = random.Random(9)
    parts = ["a", "b.", "@", "_", "é", " ", " ", "+", "(", ")", "-", ".", "1", "25", "256", "10.0.0.1", "4111 1111 1111 1111", "x@y.example", "+1 555 010 0100"]
    texts = ["".join(own.choices(parts, k=own.randint(1, 40))) for _ in range(1_500)]

    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    want = {
        k: [(kind, m.start(), m.end()) for kind, (pattern, valid) in plain.items() for m in re.finditer(pattern, text) if valid(m[0])]
        for k, text in enumerate(texts)
    }
    assert {kind for spans in want.values() for kind, _, _ in spans} == set(plain)
    got = personal_data.personal_data(frame(spark, [*enumerate(texts)])).select("doc_id", "base").collect()
    assert {r["doc_id"]: [tuple(s) for s in r["base"]] for r in got} == want
