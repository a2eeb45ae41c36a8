"""Words of text columns as 64-bit hashes, computed with whole-array steps.

Python objects for every word would dominate the cost of scanning a corpus, so
a batch of texts is read as one buffer of bytes: words are found with table
lookups and hashed with running sums.  Memory stays bounded by ``WINDOW`` bytes
of text at a time, whatever the length of a text, unless one word is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WINDOW = 1 << 17

# Odd multipliers; odd numbers have an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

_ALL = np.arange(256, dtype=np.uint8)
ASCII_LETTER = ((_ALL | 32) >= ord("a")) & ((_ALL | 32) <= ord("z")) & (_ALL < 128)
LETTER_OR_DIGIT = ASCII_LETTER | (_ALL >= 128) | ((_ALL >= ord("0")) & (_ALL <= ord("9")))
_LOWER = np.where(ASCII_LETTER, _ALL | 32, _ALL).astype(np.uint8)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words in text order: hash, byte range in ``data``, row of their text; ``data`` starts at byte ``begin`` of the column."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    data: np.ndarray
    begin: int


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the ends of its rows; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can serve as a key."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def word_windows(column: pa.Array, word: np.ndarray = LETTER_OR_DIGIT, tail: np.ndarray | None = None) -> Iterator[Words]:
    """Words of a string column, a bounded stretch of text at a time.

    ``word`` marks the byte values that words consist of; A-Z count as a-z.
    With ``tail``, a word also ends between an ASCII letter and a byte of
    ``tail``.  Words never span rows.  A stretch ends between words, which may
    be in the middle of a row.
    """
    data, ends = text_bytes(column)
    marks = word.astype(np.uint8).tobytes()
    begin = 0
    while begin < len(data):
        size = WINDOW
        while True:
            stop = min(begin + size, len(data))
            raw = data[begin:stop].tobytes()
            inside = np.frombuffer(raw.translate(marks), bool)  # several times faster than indexing
            if stop == len(data):
                break
            gap = len(inside) - 1 - int(np.argmin(inside[::-1]))
            if not inside[gap]:
                stop = begin + gap + 1
                inside = inside[: gap + 1]
                break
            size *= 2
        piece = np.frombuffer(raw.translate(_LOWER.tobytes()), np.uint8)[: stop - begin]
        cut = np.zeros(len(piece) + 1, bool)
        cut[ends[np.searchsorted(ends, begin) : np.searchsorted(ends, stop, "right")] - begin] = True
        cut[0] = cut[-1] = True
        if tail is not None:
            cut[1:-1] |= ASCII_LETTER[piece[:-1]] & tail[piece[1:]]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _power(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        terms = np.multiply(piece, up[: len(piece)], dtype=np.uint64)
        terms += up[: len(piece)]
        np.cumsum(terms, out=total[1:])
        hashed = mix((total[end] - total[start]) * down[start])
        # Words of a row are those before its end but not before the end of the row above.
        top = np.searchsorted(ends, begin, "right") - 1
        until = np.searchsorted(start, ends[top : np.searchsorted(ends, stop) + 1] - begin)
        yield Words(hashed, start, end, top + np.repeat(np.arange(len(until) - 1), np.diff(until)), piece, begin)
        begin = stop


def text_words(column: pa.Array, word: np.ndarray = LETTER_OR_DIGIT) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, rows, first bytes and ends of all words of a string column; bytes count from the start of the column."""
    found = [(w.hash, w.row, w.start + w.begin, w.end + w.begin) for w in word_windows(column, word)]
    if not found:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    return tuple(np.concatenate(part) for part in zip(*found))


def shingles(words: np.ndarray, row: np.ndarray, kept: tuple[int, ...] | int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the words at the offsets ``kept`` from each position, and where it is valid.

    A number stands for that many neighbouring words.  A position is valid if
    the last offset still lies in its row.
    """
    offsets = range(kept) if isinstance(kept, int) else kept
    span = max(offsets) + 1
    count = max(len(words) - span + 1, 0)
    total = np.zeros(count, np.uint64)
    for offset in offsets:
        total = total * _STEP + words[offset : offset + count]
    return mix(total), row[:count] == row[span - 1 : span - 1 + count]
