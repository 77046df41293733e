"""Exact token ids from a ``tokenizers`` file, computed once per piece of text instead of once per text.

Word-splitting tokenizers never merge across the border between a visible
character and the white space after it. A text can therefore be cut there and
its pieces encoded on their own: joined, their ids equal those of the whole
text. Pieces repeat far more often than texts do, so each Python worker
remembers the ids of the pieces it has seen and asks the tokenizer only for
new ones.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from tokenizers import Tokenizer

# The characters with Unicode's White_Space property, which is what the tokenizers' patterns call \s.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
_PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
visible_runs = re.compile(f"[^{WHITE_SPACE}]+").findall
_space_then_visible = re.compile(f"[{WHITE_SPACE}]+[^{WHITE_SPACE}]").match
# New pieces that are encoded as one string: a call for each of them costs more than its ids.
_CHAIN = 64
# Pieces that a worker remembers (about 130 MB). It bounds memory, not results.
MEMORY_PIECES = 700_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    """The tokenizer file's JSON text, read where the job is planned so that workers need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def spec_digest(spec: str) -> str:
    return hashlib.sha256(spec.encode()).hexdigest()


def cuts_at_space(spec: str) -> bool:
    """Whether the tokenizer splits words in a way that allows encoding pieces between white space."""
    parts = json.loads(spec)
    norm, pre = parts.get("normalizer"), parts.get("pre_tokenizer") or {}
    steps = [] if norm is None else norm.get("normalizers", [norm])
    if not all(
        s["type"] in ("NFC", "Lowercase")
        or (s["type"] == "Replace" and s["pattern"] == {"Regex": "\\s+"} and s["content"] == " ")
        for s in steps
    ):
        return False
    if any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in parts["added_tokens"]):
        return False
    if pre.get("type") == "ByteLevel":
        return pre["use_regex"] and not pre["add_prefix_space"]
    first = (pre.get("pretokenizers") or [{}])[0]
    return (
        first.get("type") == "Split"
        and first["behavior"] == "Removed"
        and first["invert"]
        and first["pattern"].get("Regex", "").endswith("|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+")
    )


def byte_sizes(spec: str) -> np.ndarray | None:
    """The number of text bytes behind each id, or None if ids don't stand for the text's own bytes."""
    parts = json.loads(spec)
    model, pre = parts["model"], parts.get("pre_tokenizer") or {}
    affixes = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    if parts.get("normalizer") or pre.get("type") != "ByteLevel" or affixes or not cuts_at_space(spec):
        return None
    sizes = {token: len(text) for text, token in model["vocab"].items()}
    sizes |= {t["id"]: len(t["content"].encode()) for t in parts["added_tokens"]}
    table = np.zeros(max(sizes) + 1, np.int64)
    table[list(sizes)] = list(sizes.values())
    return table


class PieceEncoder:
    """Encodes texts to the bytes of little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, spec: str, memory_pieces: int = MEMORY_PIECES):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = _PIECE.findall if cuts_at_space(spec) else lambda text: [text]
        self.sizes = byte_sizes(spec)
        self.memory_pieces = memory_pieces
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        pieces = [self.split(text) for text in texts]
        self._learn(set().union(*pieces) - self.known.keys())
        ids = self.known.__getitem__
        encoded = [b"".join(map(ids, part)) for part in pieces]
        while len(self.known) > self.memory_pieces:  # the newest go: frequent pieces came early
            self.known.popitem()
        return encoded

    def _learn(self, new: set[str]) -> None:
        """Add the ids of new pieces to ``known``.

        Pieces that start with white space and end visibly are joined, since their borders
        are places where texts may be cut, and the ids are dealt out again by their bytes.
        """
        chained = [] if self.sizes is None else [piece for piece in new if _space_then_visible(piece)]
        chains = [chained[k : k + _CHAIN] for k in range(0, len(chained), _CHAIN)]
        for chain, ids in zip(chains, self._ids(["".join(chain) for chain in chains]), strict=True):
            ends, borders = np.cumsum(self.sizes[ids]), np.cumsum([len(piece.encode()) for piece in chain])
            if not np.isin(borders, ends).all():  # bytes that the vocabulary lacks have no ids
                continue
            data, start = ids.tobytes(), 0
            for piece, end in zip(chain, (4 * np.searchsorted(ends, borders) + 4).tolist(), strict=True):
                self.known[piece] = data[start:end]
                start = end
        rest = list(new - self.known.keys())
        self.known.update(zip(rest, (ids.tobytes() for ids in self._ids(rest)), strict=True))

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (np.array(c.ids, "<u4") for c in coded)


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(spec)


def in_groups(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterable[list[str]]:
    """Consecutive texts (null as empty) in groups of about ``chars`` characters; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
