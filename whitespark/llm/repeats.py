"""Stretches of text that repeat a few words over and over, found with string synchronising sets.

A run is a stretch of words that repeats with its smallest period at least three times.
At the scale ``t``, a power of two, a hash chooses positions such that the next ``2 t``
words decide whether a position is chosen, and at least one of ``t`` neighbours is,
unless they lie in a stretch with a period of at most ``t / 3``.  Within a run with a
period of ``2 t`` to ``4 t`` words, a chosen position therefore has a chosen one with equal
context one period later, and no nearer: such pairs propose the periods, and comparing
words shows how far each goes.  Periods below the smallest scale are found by comparing
each word with the next ones.  Stretches with small periods are left out of the choice,
where they would tie; the runs found before supply them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whitespark.llm.common import annotated
from whitespark.llm.words import mix

REPEATS = 3
MIN_WORDS = 24
# The smallest scale; periods up to twice this number are found directly.
SCALE = 4

RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"
_NONE = np.uint64((1 << 64) - 1)
_BASE, _BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a string column as strings, the row of each, and the end of each row."""

    text: pa.Array
    row: np.ndarray
    end: np.ndarray


def split_words(column: pa.Array) -> Words:
    """Words between blanks, tabs and line breaks (ASCII); null texts have none."""
    split = pc.ascii_split_whitespace(column.fill_null(""))
    text = split.flatten()
    real = pc.not_equal(text, "")
    row = np.repeat(np.arange(len(column)), split.value_lengths().to_numpy(zero_copy_only=False))
    row = row[real.to_numpy(zero_copy_only=False)]
    return Words(text.filter(real), row, np.cumsum(np.bincount(row, minlength=len(column))))


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    steps = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
    return steps[::2], steps[1::2]


def _smallest(word: np.ndarray, start: int, end: int, period: int) -> bool:
    """Whether no part of ``period`` is a period too."""
    rest, divisor = period, 2
    while rest > 1:
        if divisor * divisor > rest:
            divisor = rest
        if rest % divisor == 0:
            part = period // divisor
            if np.array_equal(word[start : start + period - part], word[start + part : start + period]):
                return False
            while rest % divisor == 0:
                rest //= divisor
        divisor += 1
    return True


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal words at the start of two stretches, compared in growing steps."""
    at, step, size = 0, 32, min(len(a), len(b))
    while at < size:
        same = a[at : min(at + step, size)] == b[at : min(at + step, size)]
        if not same.all():
            return at + int(np.argmin(same))
        at, step = at + len(same), 2 * step
    return size


def _near(word: np.ndarray, row: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs with the periods below those of the smallest scale, as (start, end, period)."""
    found = []
    for period in range(1, 2 * SCALE + 1):
        start, end = _stretches((word[period:] == word[:-period]) & (row[period:] == row[:-period]))
        long = end - start >= (REPEATS - 1) * period
        found += [(s, e + period, period) for s, e in zip(start[long].tolist(), end[long].tolist()) if _smallest(word, s, e + period, period)]
    return found


def _chosen(word_hash: np.ndarray, end: np.ndarray, scale: int, runs: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The synchronising set at ``scale``; ``end`` is the end of each word's row.  Also the sums and powers for hashes of contexts."""
    n = len(word_hash)
    up, down = (np.full(n + 1, factor, np.uint64) for factor in (_BASE, _BASE_INVERSE))
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    total = np.concatenate([[np.uint64(0)], np.cumsum(word_hash * up[:n])])
    name = np.full(n, _NONE)
    name[: n - scale + 1] = mix((total[scale:] - total[: n - scale + 1]) * down[: n - scale + 1])
    periodic = np.zeros(n + 1, np.int64)
    for start, stop, period in runs:
        if REPEATS * period <= scale <= stop - start:
            periodic[start] += 1
            periodic[stop - scale + 1] -= 1
    name[np.cumsum(periodic[:n]) > 0] = _NONE
    least, width = name, 1
    while width < scale:  # the least of `scale` neighbours, and at last of one more
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    here, there = name[: len(least)], name[scale : scale + len(least)]
    at = np.flatnonzero((least != _NONE) & ((least == here) | (least == there)))
    return at[at + 2 * scale <= end[at]], total, down


def find_runs(words: Words) -> list[tuple[int, int, int, int]]:
    """All runs of all rows as (row, start, length, period), in this order; places count from the start of the row."""
    place = np.arange(len(words.row))
    word = words.text.dictionary_encode().indices.to_numpy(zero_copy_only=False) if len(place) else place
    runs = _near(word, words.row) if len(place) else []
    sizes = np.diff(words.end, prepend=0)
    scale = SCALE
    while True:
        # Only rows that can hold a period of this scale three times.
        kept = np.flatnonzero((sizes >= REPEATS * (2 * scale + 1))[words.row])
        if not len(kept):
            break
        runs += _at_scale(word, words.row, words.end, kept, scale, runs)
        scale *= 2
    begin = words.end - sizes
    found = {(int(words.row[s]), s - int(begin[words.row[s]]), e - s, p) for s, e, p in runs if e - s >= MIN_WORDS}
    return sorted(found, key=lambda r: (r[0], r[1], r[3]))


def _at_scale(word: np.ndarray, row: np.ndarray, ends: np.ndarray, kept: np.ndarray, scale: int,
              runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs with periods above twice and up to four times ``scale`` among the words at ``kept``."""
    moved = np.cumsum(np.bincount(kept, minlength=len(word))) - 1  # where a kept word stands among the kept ones
    few = [(int(moved[s]), int(moved[e - 1]) + 1, p) for s, e, p in runs if REPEATS * p <= scale <= e - s and kept[moved[s]] == s]
    own_row = row[kept]
    end = np.searchsorted(own_row, own_row, "right")
    at, total, down = _chosen(mix(word[kept].astype(np.uint64) + np.uint64(1)), end, scale, few)
    begin_of, found = ends - np.diff(ends, prepend=0), []
    for least, most in ((2 * scale, 3 * scale), (3 * scale, 4 * scale)):
        own = at[at + most <= end[at]]
        context = mix((total[own + most] - total[own]) * down[own]) + mix(own_row[own].astype(np.uint64))
        order = np.argsort(context, kind="stable")
        first, second = own[order[:-1]], own[order[1:]]
        period = second - first
        pairs = (context[order[:-1]] == context[order[1:]]) & (period > least) & (period <= most) & (own_row[first] == own_row[second])
        first, period = kept[first[pairs]], period[pairs]
        order = np.lexsort((first, period))
        known, until = 0, 0
        for start, distance in zip(first[order].tolist(), period[order].tolist()):
            if distance == known and start < until:
                continue  # within the stretch just seen
            low, high = int(begin_of[row[start]]), int(ends[row[start]])
            after = _reach(word[start : high - distance], word[start + distance : high])
            before = _reach(word[low:start][::-1], word[low + distance : start + distance][::-1])
            known, until = distance, start + after
            if before + after >= (REPEATS - 1) * distance and _smallest(word, start - before, until + distance, distance):
                found.append((start - before, until + distance, distance))
    return found


def _collapsed(words: Words, runs: list[tuple[int, int, int, int]]) -> pa.Array:
    """The words of each row joined by blanks, without those behind the first period of a run."""
    begin = np.append(0, words.end[:-1])
    steps = np.zeros(len(words.row) + 1, np.int64)
    for row, start, length, period in runs:
        steps[begin[row] + start + period] += 1
        steps[begin[row] + start + length] -= 1
    kept = np.cumsum(steps[:-1]) == 0
    ends = np.append(0, np.cumsum(np.bincount(words.row[kept], minlength=len(words.end))))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.text.filter(pa.array(kept))), " ")


def with_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed``.

    - runs: every stretch of at least 24 words of ``text`` that repeats with its smallest period
      at least three times and goes on in neither direction, by start, then period;
    - collapsed: the words of the text joined by blanks, with only the first period of each run.

    Words are what stands between ASCII blanks, tabs and line breaks; ``start`` counts them from 0.
    Runs may overlap.  A null or empty text has no runs and an empty collapsed text.  All
    other columns pass through; those called like the new ones give way.
    """

    def repeats(column: pa.Array) -> pa.Array:
        words = split_words(column)
        found, by_row = find_runs(words), [[] for _ in range(len(column))]
        for row, start, length, period in found:
            by_row[row].append({"start": start, "length": length, "period": period})
        runs = pa.array(by_row, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])))
        return pa.StructArray.from_arrays([runs, _collapsed(words, found)], ["runs", "collapsed"])

    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")])
    found = annotated(docs, "__repeats", f"struct<runs: {RUN}, collapsed: string>", repeats)
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], "__repeats.runs", "__repeats.collapsed")


def describe_runs(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (doc_id, text) the number of runs, the one with most repeats and digests.

    Of runs with equally many repeats the first counts, then the one with the smaller period.
    """
    runs = with_runs(docs)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)), lambda a, b: F.when(more(b, a), b).otherwise(a))
    runs = runs.withColumn("best", best)
    return runs.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
