"""Nearest vectors by inner product, found through an inverted multi-index.

Both halves of the vectors have a codebook of their own, and a cell is a pair of
centroids.  A query visits cells in the order of their summed distances, taken
one by one from a heap, until enough rows are covered; those are ranked by their
exact inner product.  Rows and queries are packed into blocks, so that the work
is matrix products between the blocks that share a cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whitespark.llm.common import stored
from whitespark.llm.words import mix

# Rows that the codebooks are fitted on; all rows are indexed.
FIT_ROWS = 20_000
# A query visits cells until they hold this share of the rows, and this many for each wanted neighbour.
VISITED_SHARE = 0.7
VISITED_ROWS = 10
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 512


def centroids(rows: int) -> int:
    """Size of each codebook: cells, which are pairs of centroids, grow with the root of the table."""
    return max(1, round(2 * rows**0.25))


def codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """Centroids of ``points`` by k-means from a fixed start; fewer if there are fewer distinct points."""
    random = np.random.default_rng(0)
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    centres = points[np.sort(random.permutation(len(points))[:size])].copy()
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T - (centres**2).sum(1) / 2, axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class MultiIndex:
    """Codebooks of both halves, and the number of rows in each cell."""

    def __init__(self, sample: np.ndarray, size: int) -> None:
        self.half = sample.shape[1] // 2
        self.books = codebook(sample[:, : self.half], size), codebook(sample[:, self.half :], size)
        self.width = len(self.books[1])
        self.rows = np.zeros(len(self.books[0]) * self.width, np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        halves = vectors[:, : self.half], vectors[:, self.half :]
        first, second = (np.argmax(h @ b.T - (b**2).sum(1) / 2, axis=1) for h, b in zip(halves, self.books))
        return first * self.width + second

    def visit(self, query: np.ndarray, enough: int) -> list[int]:
        """Cells by summed distance (the negative inner product with the centroids) until they hold ``enough`` rows."""
        distances = -self.books[0] @ query[: self.half], -self.books[1] @ query[self.half :]
        orders = [np.argsort(d, kind="stable").tolist() for d in distances]
        a, b = (np.sort(d, kind="stable").tolist() for d in distances)
        heap, visited, covered = [(a[0] + b[0], 0, 0)], [], 0
        while heap and covered < enough:
            _, i, j = heapq.heappop(heap)
            cell = orders[0][i] * self.width + orders[1][j]
            if self.rows[cell]:
                visited.append(cell)
                covered += self.rows[cell]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return visited


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all vectors of a block; rows of a block follow one another."""
    waiting: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        cells = table["cell"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_pydict({
            "block": [table["block"][0].as_py()], "ids": [table["vec_id"].to_numpy().tobytes()], "cells": [cells.astype(np.int32).tobytes()],
            "vectors": [vectors.astype(np.float64).tobytes()], "held": [np.unique(cells).tolist()]})

    for batch in batches:
        block = batch["block"].to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for start, end in zip(bounds, bounds[1:]):
            if start < end:
                if waiting and waiting[-1]["block"][0].as_py() != block[start]:
                    yield packed()
                    waiting = []
                waiting.append(batch.slice(start, end - start))
    if waiting:
        yield packed()


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest rows of each query, by largest inner product, ties by smaller id.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the rows to search for, against
    all rows but those with the query's own id.  Returns query_id, rank (from 1), vec_id and
    score.  Vectors that are null or zero, hold null or non-finite components, have a null id
    or a length other than the most common one take no part.  Repeated rows count once; an
    id with several vectors is searched for with each, and each can be found.  The index is
    approximate: nearest rows in cells that a query does not visit are missed.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query"))
    result = "query_id long, rank int, vec_id long, score double"
    sizes = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    if not sizes or k < 1:
        return spark.createDataFrame([], result)
    width = sizes[0]["n"]
    valid = valid.where(F.size("vector") == width).groupBy("vec_id", "vector").agg(F.max("is_query").alias("is_query"))
    valid = stored(valid, "vectors")
    # Of equal vectors, only those with the smallest ids can be among the nearest of any query.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")

    share = min(1.0, FIT_ROWS / sizes[0]["count"])
    sample = valid.where(F.pmod(F.xxhash64("vec_id", F.lit("fit")), F.lit(1 << 20)) <= share * (1 << 20)).select("vec_id", "vector").limit(2 * FIT_ROWS)
    index = MultiIndex(np.array([r["vector"] for r in sorted(sample.collect())] or [[1.0] * width]), centroids(sizes[0]["count"]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index.cells(_matrix(batch.column(1), width)))], ["vec_id", "vector", "cell"])

    celled = stored(rows.mapInArrow(assign, "vec_id long, vector array<double>, cell long"), "vector-cells")
    for row in celled.groupBy("cell").count().collect():  # at most one row for each pair of centroids
        index.rows[row["cell"]] = row["count"]
    # Neighbouring cells share a block until it is full; a larger cell is dealt out to several.
    first_block = (np.cumsum(index.rows) - index.rows) // ROWS_PER_BLOCK
    n_blocks = np.maximum(-(-index.rows // ROWS_PER_BLOCK), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.column(2).to_numpy()
            spread = (mix(batch.column(0).to_numpy().view(np.uint64)) % n_blocks[cell].astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first_block[cell] + spread)], ["vec_id", "vector", "cell", "block"])

    dealt = celled.mapInArrow(deal, "vec_id long, vector array<double>, cell long, block long").repartition("block").sortWithinPartitions("block", "cell")
    blocks = stored(dealt.mapInArrow(_pack, "block long, ids binary, cells binary, vectors binary, held array<long>"), "vector-blocks")
    enough = max(VISITED_ROWS * k + 1, int(VISITED_SHARE * index.rows.sum()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), QUERIES_PER_BLOCK):
                some = batch.slice(at, QUERIES_PER_BLOCK)
                queries, seen = _matrix(some.column(1), width), np.zeros((len(some), len(index.rows)), bool)
                for query, own in zip(queries, seen):
                    own[index.visit(query, enough)] = True
                yield pa.RecordBatch.from_pydict({
                    "queries": [part << 32 | made], "query_ids": [some.column(0).to_numpy().tobytes()], "query_vectors": [queries.tobytes()],
                    "seen": [np.packbits(seen).tobytes()], "cells": [np.flatnonzero(seen.any(0)).tolist()]})
                made += 1

    searches = stored(valid.where("is_query").select("vec_id", "vector").mapInArrow(
        visit, "queries long, query_ids binary, query_vectors binary, seen binary, cells array<long>"), "vector-queries")
    pairs = searches.select("queries", F.explode("cells").alias("cell")).join(blocks.select("block", F.explode("held").alias("cell")), "cell").select("queries", "block").distinct()
    met = searches.drop("cells").join(pairs, "queries").join(blocks.drop("held"), "block").select(
        "query_ids", "query_vectors", "seen", "ids", "cells", "vectors")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, queries, seen, ids, cells, points in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, ids, cells = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64), np.frombuffer(cells, np.int32)
                queries, points = (np.frombuffer(x, np.float64).reshape(-1, width) for x in (queries, points))
                seen = np.unpackbits(np.frombuffer(seen, np.uint8), count=len(query_ids) * len(index.rows)).reshape(len(query_ids), -1).astype(bool)
                scores = np.where(seen[:, cells] & (query_ids[:, None] != ids), queries @ points.T, -np.inf)
                # The last digits of a matrix product vary, so near ties are settled by sums in a fixed order.
                place = min(k, len(ids)) - 1
                least = -np.partition(-scores, place, axis=1)[:, place]
                query, row = np.nonzero((scores >= (least - 1e-9 * np.abs(least))[:, None]) & (scores > -np.inf))
                exact = (queries[query] * points[row]).sum(1)
                order = np.lexsort((ids[row], -exact, query))
                query, row, exact = query[order], row[order], exact[order]
                first = np.searchsorted(query, query)
                kept = np.arange(len(query)) - first < k
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query[kept]]), pa.array(ids[row[kept]]), pa.array(exact[kept])], ["query_id", "vec_id", "score"])

    found = met.mapInArrow(rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
