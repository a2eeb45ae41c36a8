"""Benchmark passages in training documents, found in spite of replaced words.

Seeds hash five of eight neighbouring words and ignore the other three.  Where a
seed of a document equals one of a benchmark item, both texts are laid side by
side and compared word by word around it.  Items shorter than a seed have one of
all their words.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.llm.common import annotated, lists, read_documents, stored
from whitespark.llm.words import shingles, text_bytes, text_words

# Word offsets that count in each seed.  Any stretch with 13 equal words and at most one in five replaced holds a seed of one of the masks.
MASKS = ((0, 1, 3, 4, 7), (0, 4, 5, 6, 7))
SPAN = 8
# Fewest equal words of an overlap; a shorter item must occur whole.
LEAST_WORDS = 13
# At least four of five words are equal: a replaced word costs what four equal ones earn.
MISMATCH = -4
# Benchmark characters searched for at a time, which bounds what each worker holds.
PART_CHARS = 20_000_000
# Places of a bit table that tells most seeds of documents from those of the benchmark.
SIEVE = 1 << 24

LEAK = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("matched", pa.int32()), ("item_words", pa.int32())])
LEAKS = "array<struct<item_id: long, start: long, end: long, matched: int, item_words: int>>"


def widest_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """Of the stretches with at most one in five words replaced, the one with the most equal words.

    ``equal`` tells which words are.  Returns their number and where the stretch begins and
    ends; it begins and ends with an equal word.
    """
    total = np.append(0, np.cumsum(np.where(equal, 1, MISMATCH)))
    # A stretch from each place goes on to the last place where the total is no lower.
    highest_from = np.maximum.accumulate(total[::-1])
    stop = len(equal) - np.searchsorted(highest_from, total)
    count = np.append(0, np.cumsum(equal))
    begin = int(np.argmax(count[stop] - count))
    places = begin + np.flatnonzero(equal[begin : stop[begin]])
    return (len(places), int(places[0]), int(places[-1]) + 1) if len(places) else (0, 0, 0)


class Benchmark:
    """Words and seeds of benchmark items."""

    def __init__(self, item_ids: list[int], texts: list[str | None]) -> None:
        self.item_ids = item_ids
        self.words, row, _, _ = text_words(pa.array(texts, pa.string()))
        size = np.bincount(row, minlength=len(texts))
        self.ends = np.cumsum(size)
        self.short = (size < SPAN).tolist()
        seeds = []
        for mask in MASKS:
            seed, valid = shingles(self.words, row, mask)
            seeds.append((seed[valid], np.flatnonzero(valid)))
        self.masks = [*MASKS, *(n for n in range(1, SPAN) if (size == n).any())]
        for n in self.masks[len(MASKS) :]:
            places = (self.ends - size)[size == n]
            seeds.append((shingles(self.words, row, n)[0][places], places))
        self.seeds, self.places = (np.concatenate(part) for part in zip(*seeds))
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.places = self.seeds[order], self.places[order]
        self.rows = row

    def sieve(self) -> np.ndarray:
        table = np.zeros(SIEVE, bool)
        table[(self.seeds & np.uint64(SIEVE - 1)).astype(np.int64)] = True
        return table

    def leaks(self, column: pa.Array, sieve: np.ndarray) -> pa.Array:
        """The best overlap of each text with each item, as a list for each text."""
        words, row, first, last = text_words(column)
        pairs = defaultdict(set)
        for mask in self.masks:
            seed, valid = shingles(words, row, mask)
            at = np.flatnonzero(sieve[(seed & np.uint64(SIEVE - 1)).astype(np.int64)] & valid)
            low, high = (np.searchsorted(self.seeds, seed[at], side) for side in ("left", "right"))
            number = high - low
            place = self.places[np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())]
            at = np.repeat(at, number)
            # Equal shifts between text and item are one way of laying them side by side.
            for text, item, shift in np.unique(np.stack([row[at], self.rows[place], at - place]), axis=1).T.tolist():
                if self.short[item]:
                    pairs[text, item].clear()  # one occurrence is enough; those of the whole item come last
                pairs[text, item].add(shift)
        data, ends = text_bytes(column)
        text_ends = np.cumsum(np.bincount(row, minlength=len(column)))
        found = []
        for (text, item), shifts in sorted(pairs.items()):
            own = range(self.ends[item - 1] if item else 0, self.ends[item])
            least = min(LEAST_WORDS, len(own))
            best = (least - 1, 0, 0)
            for shift in shifts:
                a = max(own.start, (text_ends[text - 1] if text else 0) - shift)
                b = min(own.stop, text_ends[text] - shift)
                equal = self.words[a:b] == words[a + shift : b + shift]
                if np.count_nonzero(equal) >= least:
                    matched, begin, stop = widest_overlap(equal)
                    best = max(best, (matched, a + shift + begin, a + shift + stop))
            if best[0] >= least:
                begin = ends[text]
                start, end = (len(data[begin:x].tobytes().decode()) for x in (first[best[1]], last[best[2] - 1]))
                found.append((text, {"item_id": self.item_ids[item], "start": start, "end": end, "matched": best[0], "item_words": len(own)}))
        return lists([f[1] for f in found], np.array([f[0] for f in found], np.int64), len(column), LEAK)


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of ``docs`` plus ``leaks``: the benchmark items (item_id, text) that each text repeats.

    Words are runs of letters and digits, in any case.  A text repeats an item if, laid side
    by side, a stretch has at least 13 equal words (all words of a shorter item) and no more
    than one in five replaced.  The list has one entry for each such item: the characters
    ``start`` to ``end`` of the longest stretch, its equal words and the item's length.
    Even an item of one word counts; ``item_words`` tells such items.  Null and empty texts
    repeat nothing.  The benchmark is searched for in parts of a bounded size.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // PART_CHARS
    empty = F.lit(None).cast(LEAKS)
    marked = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "leaks"]).withColumn("leaks", F.coalesce(empty, F.array().cast(LEAKS)))
    for part in range(parts):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select(F.col("item_id").cast("long"), "text").collect()
        if items:
            shared = docs.sparkSession.sparkContext.broadcast(Benchmark([i[0] for i in items], [i[1] for i in items]))
            marked = annotated(marked, "__found", LEAKS, _Finder(shared)).withColumn("leaks", F.concat("leaks", "__found")).drop("__found")
            if parts > 1:  # stored, so that workers hold one part at a time
                marked = stored(marked, "leaks")
                shared.unpersist()
    return marked


class _Finder:
    """Leaks of a column; the sieve is made once for each task."""

    def __init__(self, shared) -> None:
        self.shared, self.sieve = shared, None

    def __call__(self, column: pa.Array) -> pa.Array:
        if self.sieve is None:
            self.sieve = self.shared.value.sieve()
        return self.shared.value.leaks(column, self.sieve)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item that overlap, with the place in the document."""
    marked = with_leaks(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
