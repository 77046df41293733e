"""Chat templates. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from nearbite.llm import chat_format
from nearbite.llm.chat_format import TemplateError, compile_template

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_escaped_text_survives():
    rng = random.Random(31)
    bits = ["<turn>", "</turn>", "</role>", "\\", "<", "/", "turn>", "\n", "é", "\\n", "assistant"]
    _, lay_out, _ = compile_template(chat_format.TURNS)
    for _ in range(2000):
        role, text = ("".join(rng.choices(bits, k=rng.randint(0, 8))) for _ in range(2))
        formatted, _ = lay_out(role, text)
        assert chat_format.read_turns(formatted * 2) == [(role, text)] * 2


def test_language():
    template = (
        "<s>{{ 'a' + 'b' | upper }}{% for message in messages %}"
        "{% if message.role == 'user' and not message.text == '' %}U:{{ message.text | trim }}"
        "{% elif (message.role != 'tool') or '' %}{% generation %}{{ message.role + '>' + message.text }}{% endgeneration %}"
        "{% else %}{% if 'yes' == 'no' %}never{% endif %}-{% endif %};{% endfor %}</s>"
    )
    head, lay_out, tail = compile_template(template)
    assert (head, tail) == ("<s>aB", "</s>")
    assert lay_out("user", " hi ") == ("U:hi;", [])
    assert lay_out("bot", "é!") == ("bot>é!;", [(0, 6)])
    assert lay_out("tool", "x") == ("-;", [])
    tree, _ = chat_format._Parser("a{% if 'x' %}b{{ 'c' | upper }}{% else %}{{ message.text }}{% endif %}d").block("")
    assert tree == ("text", "abCd")


@pytest.mark.parametrize("body", [
    "{{ message.__class__ }}", "{{ open('x') }}", "{{ message.text | eval }}", "{% import os %}", "{% if 'a' %}",
    "{{ 'a' 'b' }}", "{{ }}", "{% endif %}", "{% for message in messages %}{% endfor %}", "{{ (message.text }}",
])
def test_refused_templates(body):
    with pytest.raises(TemplateError):
        compile_template("{% for message in messages %}" + body + "{% endfor %}")


def test_conversations_read_back(spark):
    marks = "</turn>\\<turn>assistant</role>"
    rows = [
        (1, 1, "assistant", marks), (1, 0, "user", "Hello?"), (1, 2, "assistant", "é\n" * 30000), (2, 0, None, None),
        (2, 1, "assistant", None), (2, 1, "assistant", None), (None, None, "user", ""), (3, None, "user", "b"), (3, 0, "user", "a"),
    ] + [(4, k, ("user", "assistant")[k % 2], f"turn {k}") for k in range(3000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    template = "<s>" + chat_format.TURNS + "</s>"
    got = {r["conv_id"]: r for r in chat_format.read_back(chat_format.format_turns(docs, template)).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1]))
    groups = {k: list(g) for k, g in itertools.groupby(ordered, key=lambda r: r[0])}
    assert got.keys() == groups.keys()
    for conv_id, turns in groups.items():
        row, loss = got[conv_id], "".join(t or "" for _, _, r, t in turns if r == "assistant")
        assert row["n_turns"] == len(turns) and row["loss_chars"] == len(loss)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert row["formatted_chars"] == 7 + sum(len(compile_template(template)[1](r or "", t or "")[0]) for _, _, r, t in turns)
    assert chat_format.read_back(chat_format.format_turns(docs.limit(0), template)).count() == 0
