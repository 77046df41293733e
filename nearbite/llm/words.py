"""Words of many texts at once, cut from the UTF-8 bytes of an Arrow column without a Python loop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# Bytes of text handled at once. It bounds memory, not results: a longer text stands alone.
GROUP_BYTES = 4_000_000


def groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts in groups of about ``size`` bytes: first row, bytes, and each text's start with the end last."""
    texts = pa.concat_arrays([texts]).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def cut(data: np.ndarray, inside: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Maximal runs of bytes ``inside`` words: their starts, their numbers in the vocabulary, and the vocabulary."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = texts[texts < len(data)]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    offsets = np.concatenate([[0], np.cumsum(inside)])[np.append(starts, len(data))]
    letters = pa.py_buffer(data[inside].tobytes())
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), letters])
    coded = words.dictionary_encode()
    return starts, coded.indices.to_numpy(), coded.dictionary
