"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within ``distance`` bits agree on at least one of ``distance`` + 1
segments, so comparing within equal segments loses no pair.  Within a segment
value, fingerprints are sorted by Gray rank, which puts similar ones side by
side.  A node above a run of neighbours keeps the bits that all of them share;
two nodes whose shared bits differ too often are dropped with all that is below
them, and only the rest is opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.llm.common import annotated, in_tiles, read_documents, stored, with_columns_last
from whitespark.llm.components import component_roots, local_roots

SHINGLE = 4
DISTANCE = 4
SEED = 42
# Fingerprints compared in one go; larger groups are cut into tiles of this size.
TILE = 4096
FANOUT = 16
TILE_COLUMNS = ["segment", "value", "low", "high", "side", "code"]
# Pairs of nodes opened at a time.
OPEN_PAIRS = 1 << 20


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in more than half of the shingle hashes.

    A-Z are lower-cased, words are separated by ASCII white space, and shorter texts are one
    shingle.  Null texts and texts without words have the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in Gray order, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of shared bits above sorted fingerprints, leaves first."""

    def __init__(self, codes: np.ndarray) -> None:
        """``codes`` in Gray order."""
        self.common, self.pattern = [np.full(len(codes), ~np.uint64(0))], [codes]
        while len(self.pattern[-1]) > 1:
            first = np.arange(0, len(self.pattern[-1]), FANOUT)
            ones = np.bitwise_and.reduceat(self.pattern[-1] & self.common[-1], first)
            zeros = np.bitwise_and.reduceat(~self.pattern[-1] & self.common[-1], first)
            self.common.append(ones | zeros)
            self.pattern.append(ones)


def linked(a: GrayIndex, b: GrayIndex, distance: int, roots: np.ndarray, offset: int) -> np.ndarray:
    """Join codes of two indexes that differ in at most ``distance`` bits.

    ``roots`` has the smallest linked code for those of ``a`` and, from ``offset`` on, of ``b``.
    """
    height = max(len(a.pattern), len(b.pattern)) - 1
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left, right = stack.pop()
        la, lb = min(level, len(a.pattern) - 1), min(level, len(b.pattern) - 1)
        shared = a.common[la][left] & b.common[lb][right]
        near = np.bitwise_count((a.pattern[la][left] ^ b.pattern[lb][right]) & shared) <= distance
        left, right = left[near], right[near]
        if not level:
            roots = local_roots(left, right + offset, roots)
            continue
        # Open both nodes: every child of one against every child of the other.
        step_a, step_b = (FANOUT if la == level else 1), (FANOUT if lb == level else 1)
        child_a, child_b = (x.ravel() for x in np.meshgrid(np.arange(step_a), np.arange(step_b), indexing="ij"))
        for at in range(0, len(left), OPEN_PAIRS // FANOUT**2):
            some = slice(at, at + OPEN_PAIRS // FANOUT**2)
            x = (left[some, None] * step_a + child_a).ravel()
            y = (right[some, None] * step_b + child_b).ravel()
            inside = (x < len(a.pattern[min(level - 1, len(a.pattern) - 1)])) & (y < len(b.pattern[min(level - 1, len(b.pattern) - 1)]))
            if a is b:
                inside &= x <= y
            stack.append((level - 1, x[inside], y[inside]))
    return roots


def _tile_links(distance: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the codes of each tile pair; rows of one follow one another."""
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def links(group: np.ndarray) -> pa.RecordBatch:
            codes, side, crossing = group[5].view(np.uint64), group[4], group[2, 0] != group[3, 0]
            parts = []
            if crossing and side.min() == side.max():
                return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, schema=schema)
            for own in (codes[side == 0], codes[side == 1]):
                parts.append(own[np.argsort(gray_rank(own), kind="stable")])
            joined = np.concatenate(parts)
            roots = np.arange(len(joined))
            if len(parts[1]):
                roots = linked(GrayIndex(parts[0]), GrayIndex(parts[1]), distance, roots, len(parts[0]))
            else:
                index = GrayIndex(parts[0])
                roots = linked(index, index, distance, roots, 0)
            found = np.flatnonzero(roots != np.arange(len(joined)))
            return pa.RecordBatch.from_arrays([pa.array(joined[x].view(np.int64)) for x in (found, roots[found])], schema=schema)

        rest: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in TILE_COLUMNS])
            if rest:
                rows = np.concatenate([rest[0], rows], axis=1)
            new = np.flatnonzero((np.diff(rows[:4]) != 0).any(0)) + 1
            if len(new):
                for group in np.split(rows[:, : new[-1]], new[:-1], axis=1):
                    if group.shape[1] > 1:
                        yield links(group)
            rest = [rows[:, new[-1] :] if len(new) else rows]
        if rest and rest[0].shape[1] > 1:
            yield links(rest[0])

    return join


def fingerprint_links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``code`` within ``distance`` bits of each other.

    Not every close pair is listed, but each is connected through the links.
    """
    bounds = [64 * i // (distance + 1) for i in range(distance + 2)]
    segments = [F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("code", low).bitwiseAND((1 << high - low) - 1).alias("value"))
                for i, (low, high) in enumerate(zip(bounds, bounds[1:]))]
    keyed = codes.select("code", F.explode(F.array(*segments)).alias("key")).select("key.segment", "key.value", "code")
    paired = in_tiles(keyed, ["segment", "value"], F.col("code"), TILE)
    keys = ["segment", "value", "low", "high"]
    return paired.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_tile_links(distance), "a long, b long")


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """All columns of ``docs`` plus ``fingerprint``: the 64 bits of ``fingerprint`` as a signed number."""

    def codes(column: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in column.to_pylist()], np.uint64).view(np.int64))

    return annotated(docs, "fingerprint", "long", codes)


def with_components(marked: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All columns of ``marked`` plus ``component_id`` and ``is_first``.

    ``marked`` has doc_id and fingerprint.  Documents are in one component if a chain of
    fingerprints within ``distance`` bits leads from one to the other.  ``component_id`` is
    its smallest ``doc_id``, null if it has none; ``is_first`` is true for one row of each
    component, which has that id.  Texts without words share the fingerprint 0.
    """
    rows = marked.select(F.struct(*[F.col(f"`{c}`") for c in marked.columns]).alias("row"), "fingerprint",
                         F.monotonically_increasing_id().alias("place"))
    rows = stored(rows, "fingerprints")
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "place"))
    nodes = rows.groupBy(F.col("fingerprint").alias("node")).agg(first.alias("first"))
    roots = component_roots(fingerprint_links(nodes.select(F.col("node").alias("code")), distance))
    members = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first")
    firsts = members.groupBy("root").agg(F.min("first").alias("first"))
    known = stored(members.select("node", "root").join(firsts, "root").select(F.col("node").alias("fingerprint"), "first"), "components")
    joined = rows.join(known, "fingerprint").select("row.*", F.struct("first", "place").alias("__found"))
    return with_columns_last(joined, component_id=F.col("__found.first.doc_id"), is_first=F.col("__found.first.place") == F.col("__found.place")).drop("__found")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    marked = with_components(with_fingerprints(read_documents(spark, data_dir)).drop("text"))
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
