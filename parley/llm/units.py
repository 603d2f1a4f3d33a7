"""Split Arrow batches of text at white space without a Python loop per word.

A unit is one run of ASCII white space together with the word after it (the
first unit of a text may lack the white space, the last one the word). The
units of a text, joined, give the text again, so they can be dictionary-encoded
by Arrow straight from the text buffer; whatever is expensive (tokenising,
hashing, scoring) then runs once per distinct unit instead of once per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


@dataclass
class Units:
    codes: np.ndarray  # entry of `vocabulary` for each unit, texts in order
    vocabulary: pa.Array  # the distinct units, as binary
    first: np.ndarray  # the units of text i are first[i]:first[i + 1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text (null: empty)."""
    binary = texts.cast(pa.large_binary())
    if binary.null_count:
        binary = binary.fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    data = np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_units(texts: pa.Array) -> Units:
    data, offsets = text_buffer(texts)
    if not len(data):
        return Units(np.zeros(0, np.int64), pa.array([], pa.binary()), np.zeros(len(texts) + 1, np.int64))
    space = _IS_SPACE[data]
    begins = np.empty(len(data), dtype=bool)
    begins[0] = True
    begins[1:] = space[1:] & ~space[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    bounds = np.append(starts, len(data)).astype(np.int32)
    units = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    coded = units.dictionary_encode()
    return Units(coded.indices.to_numpy(), coded.dictionary, np.searchsorted(starts, offsets))


def by_size(texts: pa.Array, max_bytes: int = 12_000_000) -> Iterator[pa.Array]:
    """Consecutive slices of about ``max_bytes`` at most (a longer text is alone)."""
    _, offsets = text_buffer(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, side="right")) - 1
        end = min(len(texts), max(begin + 1, end))
        yield texts.slice(begin, end - begin)
        begin = end
