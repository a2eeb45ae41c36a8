"""Best-fit-decreasing packing of token pieces into sequences of fixed capacity.

Best fit only looks at lengths, so equal lengths are placed together: the number
of pieces of each length (at most ``capacity`` numbers, however large the corpus)
decides every sequence.  Bins with equal free space are kept as ranges of bin
numbers, and a segment tree over the free spaces finds the tightest bins in
logarithmic time.  The outcome is that of placing one piece after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whitespark.llm.common import read_documents, stored, with_columns_last
from whitespark.llm.tokens import default_tokenizer, encoder

CAPACITY = 2048


class FreeSpaces:
    """Segment tree over free spaces 0 to ``capacity``: does an open bin have that much?"""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)

    def set(self, space: int, present: bool) -> None:
        node = space + self._leaves
        self._any[node] = present
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest free space of at least ``length``."""
        node = length + self._leaves
        if self._any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self._any[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node if self._any[2 * node] else 2 * node + 1
                return node - self._leaves
            node //= 2
        return None


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length, longest first, each into the tightest open bin.

    Returns rows (length, first piece, first bin, pieces a bin, offset in the bin): the
    pieces of that length from the first one on, up to the next row's, fill the bins
    from the first one on, so many side by side in each.
    """
    tree, open_bins, rows, bins = FreeSpaces(capacity), defaultdict(list), [], 0

    def put(space: int, first: int, number: int) -> None:
        if number and space:
            open_bins[space].append((first, number))
            tree.set(space, True)

    for length in sorted(counts, reverse=True):
        left, piece = counts[length], 0
        while left:
            space = tree.tightest(length)
            if space is None:
                space = capacity
                first, number = bins, -(-left // (capacity // length))
                bins += number
            else:
                first, number = open_bins[space].pop()
                tree.set(space, bool(open_bins[space]))
            # A bin stays the tightest until the length no longer fits.
            each = space // length
            full = min(number, left // each)
            rows.append((length, piece, first, each, capacity - space))
            put(space - each * length, first, full)
            left, piece = left - full * each, piece + full * each
            if left and full < number:
                put(space - left * length, first + full, 1)
                left, piece, full = 0, piece + left, full + 1
            put(space, first + full, number - full)
    return np.array(rows, np.int64).reshape(-1, 5)


def _ranked(capacity: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within a partition."""
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column(1).to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            place += seen[length]
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), part)), pa.array(place)], ["row", "length", "part", "place"])

    return rank


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """All columns of ``pieces`` plus ``sequence_id`` and ``offset`` (place in the sequence, from 0).

    ``pieces`` has a column ``length``.  The pieces of a sequence fill it from 0 without
    gaps.  A piece whose length is null, below 1 or above ``capacity`` fits nowhere: its
    ``sequence_id`` and ``offset`` are null.
    """
    fits = F.col("length").between(1, capacity)
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row"), F.when(fits, F.col("length")).otherwise(0).cast("long").alias("length"))
    schema = T.StructType([*rows.schema.fields, T.StructField("part", T.LongType()), T.StructField("place", T.LongType())])
    ranked = stored(rows.mapInArrow(_ranked(capacity), schema), "pack-pieces")

    by_part = ranked.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect() if r["length"]}  # at most ``capacity`` rows
    rules = best_fit(counts, capacity)
    rules = rules[np.lexsort((rules[:, 1], rules[:, 0]))]
    keys = (rules[:, 0] << 45) + rules[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, place: pd.Series) -> pd.DataFrame:
        if not len(rules):
            return pd.DataFrame({"sequence_id": length * 0, "offset": length * 0})
        length, place = length.to_numpy(), place.to_numpy()
        _, first, bin_, each, offset = rules[np.maximum(np.searchsorted(keys, (length << 45) + place, "right") - 1, 0)].T
        return pd.DataFrame({"sequence_id": bin_ + (place - first) // each, "offset": offset + (place - first) % each * length})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = by_part.select("part", "length", F.coalesce(before, F.lit(0)).alias("base"))
    found = ranked.join(bases, ["part", "length"]).withColumn("at", placed("length", F.col("place") + F.col("base")))
    return with_columns_last(found.select("row.*", F.when(F.col("length") > 0, F.col("at")).alias("__at")),
                             sequence_id=F.col("__at.sequence_id"), offset=F.col("__at.offset")).drop("__at")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of whole documents (doc_id, text), cut only where they exceed ``capacity``.

    Every document ends with ``end_id``, which is all that a null or empty text has.
    Returns doc_id, piece (from 0), start (ids of the document before it), length and
    ``ids`` (unsigned 32-bit, little-endian).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                flat, counts = encode.encode(some.column(1))
                data = np.insert(flat.astype("<u4"), np.cumsum(counts), end_id).tobytes()
                counts = counts + 1
                number = -(-counts // capacity)
                doc = np.repeat(np.arange(len(some)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * capacity
                length = np.minimum(counts[doc] - start, capacity)
                begin = (np.cumsum(counts) - counts)[doc] + start
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                     pa.array([data[4 * a : 4 * b] for a, b in zip(begin.tolist(), (begin + length).tolist())], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def packed_documents(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) as pieces packed into sequences of 2048 tokens, each described by a checksum of its ids."""
    pieces = token_pieces(docs, default_tokenizer(), end_id=0)
    return pack_best_fit(pieces.selectExpr("doc_id", "piece", "start", "length", "crc32(ids) as ids_crc32"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few token sequences as best fit finds."""
    return packed_documents(read_documents(spark, data_dir))
