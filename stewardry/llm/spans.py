"""Word and line spans of Arrow text columns, hashed in bulk.

The functions work on the UTF-8 bytes of many documents at once, so that a task spends its time
in vectorised loops and not in a Python loop per word. Memory follows ``SLICE_BYTES``, or the
longest single document if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once.
SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that white space separates.
PLAIN_WORD = ~SPACE
#: Bytes of words made of digits, lower-case ASCII letters and everything beyond ASCII.
LETTER_WORD = np.zeros(256, dtype=bool)
LETTER_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Texts(NamedTuple):
    """Neighbouring rows of a text column: their joined bytes, and where each row begins (and ends)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole rows of about ``most`` bytes; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        until = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield Texts(row, raw[ends[row] : ends[until]], ends[row : until + 1] - ends[row])
        row = until


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each span's bytes; ``starts`` and ``ends`` both ascend.

    A polynomial prefix sum is carried over blocks of bytes, so spans may have any length.
    """
    codes = _byte_codes(seed)
    total, scale, unscale = np.uint64(0), 1, 1
    out, shift = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    for at in range(0, len(data) + 1, _BLOCK):
        block = data[at : at + _BLOCK]
        sums = np.empty(len(block) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(codes[block] * _POWERS[: len(block)], out=sums[1:])
        sums = sums * np.uint64(scale) + total
        a, b = np.searchsorted(starts, (at, at + _BLOCK))
        out[a:b] -= sums[starts[a:b] - at]
        shift[a:b] = _INVERSES[starts[a:b] - at] * np.uint64(unscale)
        a, b = np.searchsorted(ends, (at, at + _BLOCK))
        out[a:b] += sums[ends[a:b] - at]
        total = sums[-1]
        scale = scale * int(_POWERS[_BLOCK]) % (1 << 64)
        unscale = unscale * int(_INVERSES[_BLOCK]) % (1 << 64)
    return mix(out * shift + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Byte spans of words, and the index of each document's first word (one more than documents)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(texts: Texts, data: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` inside each document."""
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    if len(data):
        edge = ~inside
        new = np.zeros(len(data) + 1, dtype=bool)
        new[texts.offsets] = True
        begins[1:] &= edge[:-1] | new[1:-1]
        stops[:-1] &= edge[1:] | new[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` neighbouring word hashes."""
    count = max(len(words) - width + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mix(out)


def windows_of(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index where each window begins that lies in one document, and that document's index."""
    counts = np.diff(first)
    document = np.repeat(np.arange(len(counts)), counts)
    index = np.arange(len(document))
    whole = index + width <= first[1:][document]
    return index[whole], document[whole]


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in any of the intervals."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0
