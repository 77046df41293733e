"""Conversations as training text, laid out by a small template language.

A template is text with ``{{ value }}`` and ``{% statement %}`` parts. Text before
and after ``{% for message in messages %}`` frames a conversation, and the loop's
body lays out one turn. ``{% generation %}`` marks what a model learns to write. A
template is compiled once per task: parsed to a syntax tree, its constant parts folded,
and turned into Python functions. It reads ``message.role`` and ``message.text`` and
can call the filters listed here, nothing else.

Turns are laid out where they are read, each on its own, so a conversation of any
length spreads over tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings that mark turns. Inside texts and roles ``escape`` puts a backslash before them, and before backslashes.
OPEN, SPLIT, CLOSE = "<turn>", "</role>", "</turn>"
TURNS = (
    "{% for message in messages %}"
    "<turn>{{ message.role | escape }}</role>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}</turn>\n"
    "{% endfor %}"
)
_SPECIAL = re.compile(r"\\|(?=" + "|".join(map(re.escape, (OPEN, SPLIT, CLOSE))) + ")")
_CONTENT = r"((?:[^\\<]|\\.|<(?!/?turn>|/role>))*+)"
_TURN = re.compile(re.escape(OPEN) + _CONTENT + re.escape(SPLIT) + _CONTENT + re.escape(CLOSE), re.DOTALL)


def escape(text: str) -> str:
    return _SPECIAL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "lower": str.lower, "upper": str.upper, "title": str.title, "trim": str.strip}
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:'([^']*)'|(message\.(?:role|text)\b)|(==|!=|[|()+])|(\w+))\s*")


class TemplateError(ValueError):
    pass


class _Parser:
    """Syntax trees as tuples: ``("text", s)``, ``("field", name)``, ``("call", function, *arguments)``,
    ``("if", test, then, otherwise)``, ``("generation", body)``, ``("all", *parts)``."""

    def __init__(self, template: str):
        pieces = _TAG.split(template)
        self.parts = []
        for text, value, statement in zip(pieces[::3], [*pieces[1::3], None], [*pieces[2::3], None], strict=True):
            self.parts += [("text", text)] if text else []
            self.parts += [("value", value)] if value is not None else []
            self.parts += [("statement", " ".join(statement.split()))] if statement is not None else []
        self.parts.reverse()

    def block(self, *ends: str) -> tuple[tuple, str]:
        """Parts up to a statement that starts with one of ``ends`` (or the end of the template), and that statement."""
        found = []
        while self.parts:
            kind, content = self.parts.pop()
            word = content.split(" ")[0]
            if kind == "text":
                found.append((kind, content))
            elif kind == "value":
                found.append(self.expression(content))
            elif word in ends:
                return fold(("all", *found)), content
            elif word == "if":
                found.append(self.condition(content[2:]))
            elif content == "generation":
                found.append(fold(("generation", self.block("endgeneration")[0])))
            elif content == "for message in messages":
                if "endfor" in ends or "" not in ends:
                    raise TemplateError("the loop over messages stands at the top of a template")
                return fold(("all", *found)), content
            else:
                raise TemplateError(f"unknown or misplaced statement: {content}")
        if "" not in ends:
            raise TemplateError(f"missing {ends[0]}")
        return fold(("all", *found)), ""

    def condition(self, test: str) -> tuple:
        then, end = self.block("elif", "else", "endif")
        if end.startswith("elif"):
            otherwise = self.condition(end[4:])
        else:
            otherwise = self.block("endif")[0] if end == "else" else ("text", "")
        return fold(("if", self.expression(test), then, otherwise))

    def expression(self, source: str) -> tuple:
        tokens, at = [], 0
        while at < len(source.rstrip()):
            token = _TOKEN.match(source, at)
            if not token:
                raise TemplateError(f"cannot read: {source[at:]}")
            tokens.append((token.lastindex, token[token.lastindex]))
            at = token.end()
        tokens.append((0, ""))
        tokens.reverse()
        tree = self.binary(tokens, 0)
        if tokens[-1][0]:
            raise TemplateError(f"unexpected {tokens[-1][1]} in {source}")
        return tree

    LEVELS = (
        {"or": lambda a, b: a or b},
        {"and": lambda a, b: a and b},
        {"==": lambda a, b: "true" if a == b else "", "!=": lambda a, b: "true" if a != b else ""},
        {"+": lambda a, b: a + b},
    )

    def binary(self, tokens: list, level: int) -> tuple:
        if level == len(self.LEVELS):
            return self.operand(tokens)
        tree = self.binary(tokens, level + 1)
        while tokens[-1][0] in (3, 4) and tokens[-1][1] in self.LEVELS[level]:
            operator = self.LEVELS[level][tokens.pop()[1]]
            tree = fold(("call", operator, tree, self.binary(tokens, level + 1)))
        return tree

    def operand(self, tokens: list) -> tuple:
        kind, token = tokens.pop()
        if kind == 1:
            tree = ("text", token)
        elif kind == 2:
            tree = ("field", token.removeprefix("message."))
        elif token == "not":
            return fold(("call", lambda a: "" if a else "true", self.operand(tokens)))
        elif token == "(":
            tree = self.binary(tokens, 0)
            if tokens.pop()[1] != ")":
                raise TemplateError("missing )")
        else:
            raise TemplateError(f"unexpected {token or 'end'}")
        while tokens[-1] == (3, "|"):
            tokens.pop()
            name = tokens.pop()[1]
            if name not in FILTERS:
                raise TemplateError(f"unknown filter: {name}")
            tree = fold(("call", FILTERS[name], tree))
        return tree


def fold(tree: tuple) -> tuple:
    """The same tree with what doesn't depend on a message worked out; its children are folded already."""
    kind, *children = tree
    if kind == "call" and all(c[0] == "text" for c in children[1:]):
        return ("text", children[0](*(c[1] for c in children[1:])))
    if kind == "if" and children[0][0] == "text":
        return children[1] if children[0][1] else children[2]
    if kind == "generation" and children[0] == ("text", ""):
        return children[0]
    if kind == "all":
        parts: list[tuple] = []
        for part in (p for c in children for p in (c[1:] if c[0] == "all" else [c])):
            if part[0] == "text" and parts and parts[-1][0] == "text":
                parts[-1] = ("text", parts[-1][1] + part[1])
            elif part != ("text", ""):
                parts.append(part)
        return parts[0] if len(parts) == 1 else ("all", *parts) if parts else ("text", "")
    return tree


# Writes its part of a turn to ``out`` and the places of generated text to ``spans``; returns the length so far.
Writer = Callable[[dict, list, list, int], int]


def value(tree: tuple) -> Callable[[dict], str]:
    """A function from a message to the value of an expression."""
    kind, *rest = tree
    if kind == "text":
        return lambda message: rest[0]
    if kind == "field":
        return lambda message: message[rest[0]]
    function, *arguments = rest[0], *map(value, rest[1:])
    if len(arguments) == 1:
        return lambda message: function(arguments[0](message))
    return lambda message: function(arguments[0](message), arguments[1](message))


def writer(tree: tuple) -> Writer:
    kind, *rest = tree
    if kind == "all":
        writers = [writer(part) for part in rest]

        def write_all(message, out, spans, at):
            for write in writers:
                at = write(message, out, spans, at)
            return at

        return write_all
    if kind == "if":
        test, then, otherwise = value(rest[0]), writer(rest[1]), writer(rest[2])
        return lambda message, out, spans, at: (then if test(message) else otherwise)(message, out, spans, at)
    if kind == "generation":
        body = writer(rest[0])

        def write_generated(message, out, spans, at):
            end = body(message, out, spans, at)
            spans.append((at, end))
            return end

        return write_generated
    get = value(tree)

    def write_value(message, out, spans, at):
        out.append(get(message))
        return at + len(out[-1])

    return write_value


def compile_template(template: str) -> tuple[str, Callable[[str, str], tuple[str, list[tuple[int, int]]]], str]:
    """Text before the turns, a function from role and text to a turn's layout and generated spans, and text after."""
    parser = _Parser(template)
    head, loop = parser.block("")
    if not loop:
        raise TemplateError("a template needs {% for message in messages %}")
    body = writer(parser.block("endfor")[0])
    tail, more = parser.block("")
    if more or head[0] != "text" or tail[0] != "text":
        raise TemplateError("outside its one loop a template holds only constant text")

    def lay_out(role: str, text: str) -> tuple[str, list[tuple[int, int]]]:
        out, spans = [], []
        body({"role": role, "text": text}, out, spans, 0)
        return "".join(out), spans

    return head[1], lay_out, tail[1]


def format_turns(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """``conv_id, turn, part, formatted, spans``: the pieces of every conversation's training text.

    In the order of ``part, turn, formatted`` they join to the whole text: the
    template's head is part 0, turns are part 1, its tail part 2. ``spans`` has start and
    end (exclusive, in code points of the piece) of generated text. Null roles and texts
    count as empty. Repeated rows are turns of their own, a null ``turn`` comes first,
    and rows without ``conv_id`` form one conversation.
    """
    head, _, tail = compile_template(template)
    kinds = {f.name: f.dataType.simpleString() for f in conversations.schema}

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, turn, _ = compile_template(template)
        spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        for batch in batches:
            laid = [turn(r or "", t or "") for r, t in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True)]
            texts = pa.array([text for text, _ in laid], pa.string())
            spans = pa.array([[{"start": a, "end": b} for a, b in found] for _, found in laid], spans_type)
            part = pa.array([1] * len(laid), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], part, texts, spans], ["conv_id", "turn", "part", "formatted", "spans"])

    schema = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, part int, formatted string, spans array<struct<start:int,end:int>>"
    pieces = conversations.select("conv_id", "turn", "role", "text").mapInArrow(lay_out, schema)
    frame = [(part, text) for part, text in ((0, head), (2, tail)) if text]
    if frame:
        texts = F.explode(F.array(*(F.struct(F.lit(p).alias("part"), F.lit(t).alias("formatted")) for p, t in frame))).alias("frame")
        ends = conversations.select("conv_id").distinct().select("conv_id", F.lit(None).cast(kinds["turn"]).alias("turn"), texts)
        pieces = pieces.unionByName(ends.select("conv_id", "turn", "frame.*", F.array().cast("array<struct<start:int,end:int>>").alias("spans")))
    return pieces


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in text laid out by the template ``TURNS``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_back(pieces: DataFrame) -> DataFrame:
    """Per conversation, what its training text holds: turns, their digest, and the generated text's length and digest.

    Pieces pass in order through one task per conversation, since a digest depends on
    everything before it; a task keeps only one piece in memory.
    """
    kind = pieces.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def finished(rows: list, conv_type: pa.DataType) -> pa.RecordBatch:
            values = [(i, n, turns.hexdigest(), chars, loss.hexdigest(), length) for i, n, turns, chars, loss, length in rows]
            return pa.RecordBatch.from_arrays([pa.array(c, t or conv_type) for c, t in zip(zip(*values, strict=True), types, strict=True)], names)

        conv_type = None
        for batch in batches:
            done, conv_type = [], batch["conv_id"].type
            for conv_id, formatted, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "spans")), strict=True):
                if current is None or current[0] != conv_id:
                    done += [current] if current else []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(formatted):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for span in spans:
                    text = unescape(formatted[span["start"] : span["end"]])
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += len(formatted)
            if done:
                yield finished(done, conv_type)
        if current:
            yield finished([current], conv_type)

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "formatted")
    return ordered.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
