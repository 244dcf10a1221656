"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; one longer text is taken alone.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_is_word = np.zeros(256, bool)
_is_word[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_digit = np.zeros(256, bool)
_digit[48:58] = True
_stop = np.zeros(256, bool)
_stop[[10, 13, 33, 46, 58, 63]] = True


class Words(NamedTuple):
    """Words of consecutive texts; ``text`` is each word's text within the chunk."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hasher:
    """Powers of the hash base and of its inverse, grown when a longer text needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


_hasher = _Hasher()


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` with their joined bytes and the offsets of each text; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the values in each range; equal runs have equal hashes wherever they stand."""
    _hasher.reach(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _hasher.up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * _hasher.down[start])


def split_words(raw: np.ndarray, offsets: np.ndarray) -> Words:
    """Lower-cased words (runs of letters, digits and non-ASCII characters) with 64-bit hashes.

    Lower-casing covers A-Z and the accented capitals of Latin-1.
    """
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _is_word[raw]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(raw))]
    begins[edge] |= inside[1:-1][edge]
    ends[edge - 1] |= inside[1:-1][edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    low = _lower[raw]
    accented = np.flatnonzero(raw[:-1] == 0xC3) + 1
    accented = accented[(raw[accented] >= 0x80) & (raw[accented] <= 0x9E) & (raw[accented] != 0x97)]
    low[accented] += 0x20
    value = run_hashes(low.astype(np.uint64) + np.uint64(1), start, end)
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, end, value, raw, offsets)


def counted(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of set flags in each range."""
    total = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, out=total[1:], dtype=np.int32)
    return total[end] - total[start]


def is_number(words: Words) -> np.ndarray:
    return _digit[words.raw[words.start]]


def is_name(words: Words, opening: bool = False) -> np.ndarray:
    """Capitalised words; those that open a text, a line or a sentence only with ``opening``."""
    raw = words.raw
    first = raw[words.start]
    second = raw[np.minimum(words.start + 1, len(raw) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    after = np.minimum(words.start + np.where(first == 0xC3, 2, 1), len(raw) - 1)
    lower_next = ((raw[after] >= 97) & (raw[after] <= 122)) | (raw[after] >= 128)
    capital &= lower_next & (words.end - words.start > 1)
    if opening:
        return capital
    before = np.r_[0, words.end[:-1]]
    opens = counted(_stop[raw], np.minimum(before, words.start), words.start) > 0
    opens |= np.r_[True, words.text[1:] != words.text[:-1]]
    return capital & ~opens
