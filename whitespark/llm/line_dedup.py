"""Removal of lines that repeat an earlier line, exactly or nearly, anywhere in a corpus.

A line is the set of its five-word shingles.  Two lines match if their sets have a
Jaccard similarity of at least 0.8, found by an exact set-similarity join: with
shingles ordered from rare to common, matching lines share one among the first
fifth of their shingles, at places that leave enough shingles to share, and have
similar sizes.  Only such pairs are compared in full, each where its first shared
shingle is looked at, so that every link between two texts counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whitespark.llm.common import in_tiles, read_documents, stored
from whitespark.llm.components import component_roots, local_roots
from whitespark.llm.words import mix, shingles, text_words

SHINGLE = 5
SIMILARITY = 0.8
# Counters of shingles: common ones stand out in them at any corpus size.
COUNTERS = 1 << 18
# Places of the bit table that tells which lines to read again.
SIEVE = 1 << 26
TILE = 512
ROWS = 1024
# Pairs of lines looked at, and shingles compared, at a time.
PAIRS = 1 << 16
SHINGLES = 1 << 20

# Links of a text within some groups, the smallest text that they lead to, and the place of its earliest earlier match.
LINKS = "line_id long, links long, root long, doc long, copy long, line long"


class Lines:
    """Lines of a string column: the row and number of each, and its words."""

    def __init__(self, column: pa.Array) -> None:
        split = pc.split_pattern(column.fill_null(""), "\n")
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        self.row = np.repeat(np.arange(len(column)), counts)
        self.number = np.arange(len(self.row)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.words, self.line, _, _ = text_words(split.flatten())
        self.size = np.bincount(self.line, minlength=len(self.row))

    def identities(self) -> np.ndarray:
        """A hash of the words of each line and their order."""
        ends = np.cumsum(self.size)
        place = np.arange(len(self.words)) - np.repeat(ends - self.size, self.size)
        sums = np.append(np.uint64(0), np.cumsum(mix(self.words + place.astype(np.uint64))))
        return mix(sums[ends] - sums[ends - self.size]).view(np.int64)

    def only(self, chosen: np.ndarray) -> None:
        """Keep the words of the ``chosen`` lines."""
        kept = chosen[self.line]
        self.words, self.line = self.words[kept], self.line[kept]
        self.size = np.where(chosen, self.size, 0)

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of all lines and the line of each."""
        found, valid = shingles(self.words, self.line, SHINGLE)
        found, lines = [found[valid]], [self.line[: len(valid)][valid]]
        first = np.cumsum(self.size) - self.size
        for short in range(1, SHINGLE):  # a shorter line is one shingle
            own = np.flatnonzero(self.size == short)
            if len(own):
                found.append(shingles(self.words, self.line, short)[0][first[own]])
                lines.append(own)
        return np.concatenate(found), np.concatenate(lines)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def _shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles occur, summed by counter."""
    pieces = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                total += np.bincount(_counter(Lines(batch.column(0).slice(at, ROWS)).shingles()[0]), minlength=COUNTERS)
        yield pa.RecordBatch.from_pydict({"piece": list(range(pieces)), "counts": [c.tobytes() for c in np.split(total, pieces)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(*(c.to_pylist() for c in batch.columns)):
                totals[piece] = totals.get(piece, 0) + np.frombuffer(counts, np.int64)
        if totals:
            yield pa.RecordBatch.from_pydict({"piece": list(totals), "counts": [t.tobytes() for t in totals.values()]})

    schema = "piece long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).collect()  # of a fixed size
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)] or [np.zeros(COUNTERS, np.int64)])


def _ordered(lines: Lines, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each line, line by line, rare ones first; and the number of each line."""
    found, line = lines.shingles()
    rare = rarity[_counter(found)]
    # One number in the order of line, rarity and hash sorts much faster than three.
    key = line.astype(np.uint64) << np.uint64(40) | rare << np.uint64(34) | found >> np.uint64(30)
    order = np.argsort(key)
    found, line, key = found[order], line[order], key[order]
    if len(lines.row) >= 1 << 24 or ((key[1:] == key[:-1]) & (found[1:] != found[:-1])).any():
        order = np.lexsort((found, rare[order], line))
        found, line = found[order], line[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (line[1:] != line[:-1])
    return found[new], np.bincount(line[new], minlength=len(lines.row))


def _pack(values: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Lists of the first ``kept`` values of each stretch."""
    begin = np.append(0, ends[:-1])
    stops = np.cumsum(kept)
    taken = np.repeat(begin - stops + kept, kept) + np.arange(int(kept.sum()))
    return pa.ListArray.from_arrays(pa.array(np.append(0, stops).astype(np.int32)), pa.array(values[taken].view(np.int64)))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of distinct lines within groups that share a shingle, as rows of ``LINKS``."""
    waiting: list[pa.RecordBatch] = []
    for batch in _with_end(batches):
        waiting += [batch] if batch is not None else []
        if not sum(map(len, waiting)):
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        keys = np.stack([table[c].to_numpy() for c in ("token", "low", "high")])
        starts = np.append(0, np.flatnonzero((np.diff(keys) != 0).any(0)) + 1)
        # The last group may go on in the next batch.
        ends = np.append(starts[1:], len(table))[: len(starts) if batch is None else -1]
        offsets = table["shingles"].combine_chunks().offsets.to_numpy()
        for few in _portions(offsets[ends] - offsets[starts[: len(ends)]]):
            first = starts[few[0]]
            yield from _compare(table.slice(first, ends[few[-1]] - first).combine_chunks(), starts[few] - first)
        if batch is None:
            return
        waiting = table.slice(starts[-1]).to_batches()


def _portions(sizes: np.ndarray) -> list[np.ndarray]:
    """Numbers of consecutive items with about ``SHINGLES`` shingles together, a larger item alone."""
    total = np.cumsum(sizes, dtype=np.int64)
    return [part for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff((total - 1) // SHINGLES)) + 1) if len(part)]


def _compare(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    n = len(table)
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    ends = np.append(starts[1:], n)[group]
    side, crossing = table["side"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
    doc, copy, line, line_id = (table[c].to_numpy() for c in ("doc", "copy", "line", "line_id"))
    by_rank = np.lexsort((line, copy, doc))
    rank = np.empty(n, np.int64)
    rank[by_rank] = np.arange(n)
    texts, text = np.unique(line_id, return_inverse=True)
    links, match, roots = np.zeros(len(texts), np.int64), np.full(len(texts), n), np.arange(len(texts))
    lists = table["shingles"].combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets, values = offsets - offsets[0], lists.flatten().to_numpy()
    size = np.diff(offsets)
    # Where the shared shingle stands in each row, which bounds what two rows can share before and after it.
    place = np.flatnonzero(values == np.repeat(table["token"].to_numpy(), size)) - offsets[:-1]
    later = ends - np.arange(n) - 1
    until = np.cumsum(later)
    for at in range(0, int(until[-1]), PAIRS):
        pair = np.arange(at, min(at + PAIRS, int(until[-1])))
        a = np.searchsorted(until, pair, "right")
        b = a + 1 + pair - (until[a] - later[a])
        small, large = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        most = np.minimum(place[a], place[b]) + np.minimum(size[a] - place[a], size[b] - place[b])
        near = (small >= SIMILARITY * large) & (most >= SIMILARITY * (small + large - most) - 1e-9)
        near &= (~crossing[a] | (side[a] != side[b])) & (line_id[a] != line_id[b])
        near_a, near_b = a[near], b[near]
        for few in _portions(size[near_a]):
            a, b = near_a[few], near_b[few]
            # Every shingle of the rows in these pairs as one sorted list of keys (row, shingle).
            rows = np.unique(np.append(a, b))
            begin = np.cumsum(size[rows]) - size[rows]
            shingle = np.unique(values[np.repeat(offsets[rows] - begin, size[rows]) + np.arange(int(size[rows].sum()))], return_inverse=True)[1]
            distinct = int(shingle.max(initial=0)) + 1
            keys = np.sort(np.repeat(np.arange(len(rows)), size[rows]) * distinct + shingle)
            own = np.repeat(np.arange(len(a)), size[a])
            step = np.arange(len(own)) - np.repeat(np.cumsum(size[a]) - size[a], size[a])
            row_a, row_b = np.searchsorted(rows, a), np.searchsorted(rows, b)
            wanted = row_b[own] * distinct + shingle[begin[row_a][own] + step]
            common = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
            shared = np.bincount(own, common, len(a))
            # A pair with an earlier shingle in common counts in the group of that one.
            counts = np.bincount(own, common & (step < place[a][own]), len(a)) == 0
            counts &= shared >= SIMILARITY * (size[a] + size[b] - shared) - 1e-9
            a, b = a[counts], b[counts]
            earlier = rank[a] < rank[b]
            first, second = np.where(earlier, a, b), np.where(earlier, b, a)
            np.minimum.at(match, text[second], rank[first])
            links += np.bincount(text[np.append(a, b)], minlength=len(texts))
            roots = local_roots(text[a], text[b], roots)
    found = np.flatnonzero(links)
    at, unmatched = by_rank[np.minimum(match[found], n - 1)], match[found] == n
    places = [pa.array(c[at], mask=unmatched) for c in (doc, copy, line)]
    yield pa.RecordBatch.from_arrays([pa.array(texts[found]), pa.array(links[found]), pa.array(texts[roots[found]]), *places],
                                     ["line_id", "links", "root", "doc", "copy", "line"])


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``__doc``, the id with a number for null, and ``__copy``, which tells rows of one id apart.

    Rows that share an id, or have none, are stored: read again, they keep their numbers.
    """
    docs = docs.withColumn("__doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    shared = stored(docs.groupBy("__doc").count().where("count > 1").select("__doc"), "shared-ids")
    single = docs.withColumn("__copy", F.lit(0).cast("long"))
    if shared.isEmpty():
        return single
    copies = docs.join(shared, "__doc", "left_semi").withColumn("__copy", F.monotonically_increasing_id())
    return single.join(shared, "__doc", "left_anti").unionByName(stored(copies, "shared-id-rows"))


def matching_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) that match another one, with their classes.

    Returns doc_id, line (from 0) and
    - text_id: equal for lines with the same words in the same order,
    - links: how many other texts match this one,
    - class_id: equal for lines that a chain of matches connects,
    - first_doc_id and first_line: the earliest line that matches this one, if it is earlier.

    Lines are in the order of doc_id, null first, then of their number.  Words are runs of
    letters and digits, in any case; lines with fewer than five words match equal ones only,
    and lines without words match nothing.  Rows with equal ids are documents of their own,
    one after the other.
    """
    lines, sets, links = _linked(_told_apart(docs))
    links = stored(links, "line-links")
    roots = component_roots(links.select(F.col("line_id").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("line_id"), "root")
    texts = _texts(sets, links).join(roots, "line_id", "left").withColumn("class_id", F.coalesce("root", "line_id"))
    named = lambda c: F.when(c != -(1 << 63), c)
    return _places(lines, texts).select(
        named(F.col("doc")).alias("doc_id"), "line", F.col("line_id").alias("text_id"), "links", "class_id",
        named(F.col("earlier.doc")).alias("first_doc_id"), F.col("earlier.line").alias("first_line"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The ``matching_lines`` that match an earlier one, even if that one is repeated itself."""
    return matching_lines(docs).where("first_line is not null")


def _texts(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Texts that have copies or links, with the number of links and the earliest earlier match."""
    match = F.min(F.when(F.col("line").isNotNull(), F.struct("doc", "copy", "line"))).alias("match")
    linked = links.groupBy("line_id").agg(F.sum("links").alias("links"), match)
    return sets.join(linked, "line_id", "left").where("n > 1 or links is not null").withColumn("links", F.coalesce("links", F.lit(0).cast("long")))


def _places(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """All lines with one of ``texts`` and the ``earlier`` place that each repeats, if any."""
    place = F.struct("doc", "copy", "line")
    found = lines.select("line_id", "doc", "copy", "line").join(texts, "line_id")
    return found.withColumn("earlier", F.coalesce("match", F.when(place != F.col("first"), F.col("first"))))


def _linked(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines of documents that are told apart, their distinct texts, and the links between those."""
    spark = docs.sparkSession
    docs = docs.select(F.col("__doc").alias("doc"), F.col("__copy").alias("copy"), F.col("text").cast("string").alias("text"))
    rarity = spark.sparkContext.broadcast(np.floor(np.log2(_shingle_counts(docs) + 1)).astype(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines with a hash of their words and the shingles by which matches are found."""
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.slice(at, ROWS)
                lines = Lines(some.column(2))
                found, size = _ordered(lines, rarity.value)
                used = np.flatnonzero(size)
                size = size[used]
                ends = np.cumsum(size)
                line_id = lines.identities()[used]
                # Copies need no shingles of their own.
                first = np.zeros(len(used), bool)
                first[np.unique(line_id, return_index=True)[1]] = True
                kept = np.where(first, size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1, 0)
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(i).take(pa.array(lines.row[used])) for i in (0, 1)), pa.array(lines.number[used]), pa.array(line_id), _pack(found, ends, kept)],
                    ["doc", "copy", "line", "line_id", "tokens"])

    lines = stored(docs.mapInArrow(describe, "doc long, copy long, line long, line_id long, tokens array<long>"), "lines")
    sets = lines.groupBy("line_id").agg(F.min(F.struct("doc", "copy", "line")).alias("first"), F.count("*").alias("n"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct rows whose token has another line; rows are sorted."""
        rest = None
        for batch in _with_end(batches):
            rows = [b for b in (rest, batch) if b is not None]
            token, line_id = (np.concatenate([r.column(i).to_numpy() for r in rows] or [np.zeros(0, np.int64)]) for i in (0, 1))
            if not len(token):
                return
            new = np.append(True, (token[1:] != token[:-1]) | (line_id[1:] != line_id[:-1]))
            token, line_id = token[new], line_id[new]
            equal = token[1:] == token[:-1]
            paired = np.append(equal, False) | np.append(False, equal)
            last = len(token) if batch is None else len(token) - 1
            if rest is not None and rest_paired:
                paired[0] = True
            kept = np.flatnonzero(paired[:last])
            rare = rarity.value[_counter(token[kept].view(np.uint64))].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(token[kept]), pa.array(line_id[kept]), pa.array(rare)], ["token", "line_id", "rare"])
            if batch is None:
                return
            rest, rest_paired = pa.RecordBatch.from_arrays([pa.array(token[last:]), pa.array(line_id[last:])], ["token", "line_id"]), bool(paired[last])

    postings = lines.select("line_id", F.explode("tokens").alias("token")).select("token", "line_id")
    postings = stored(postings.repartition("token").sortWithinPartitions("token", "line_id").mapInArrow(shared, "token long, line_id long, rare long"), "line-tokens")
    # Near copies share many tokens; of tokens with the same lines, the first in the order of shingles is enough.
    groups = postings.groupBy("token", "rare").agg(F.count("*").alias("n"), F.sum(F.xxhash64("line_id").cast("decimal(38,0)")).alias("members"))
    unsigned = F.col("token").bitwiseXOR(F.lit(-(1 << 63)))
    firsts = groups.groupBy("n", "members").agg(F.min(F.struct("rare", unsigned.alias("unsigned"), "token")).alias("least")).select("least.token")
    postings = stored(postings.select("token", "line_id").join(firsts, "token"), "line-tokens")

    # The whole of a text is read where it first stands.
    wanted = postings.select("line_id").distinct().join(sets, "line_id").select("line_id", "first.*")
    wanted = stored(wanted.withColumn("home", F.xxhash64("doc", "copy")), "line-homes")
    place = F.col("line_id").bitwiseXOR(F.col("home"))
    homes = spark.sparkContext.broadcast(_bits(wanted.select(F.explode(F.array("home", place)))))

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All shingles of the lines that may match others."""
        for batch in batches:
            batch = batch.filter(pa.array(_has_bit(homes.value, batch.column(1).to_numpy().view(np.uint64))))
            for at in range(0, len(batch), ROWS):
                some = batch.slice(at, ROWS)
                lines = Lines(some.column(0))
                line_id, home = lines.identities(), some.column(1).to_numpy()[lines.row]
                place = line_id ^ home
                known = np.flatnonzero((lines.size > 0) & _has_bit(homes.value, place.view(np.uint64)))
                chosen = np.zeros(len(place), bool)
                chosen[known[np.unique(place[known], return_index=True)[1]]] = True
                lines.only(chosen)
                found, size = _ordered(lines, rarity.value)
                used = np.flatnonzero(size)
                yield pa.RecordBatch.from_arrays([pa.array(line_id[used]), pa.array(home[used]), _pack(found, np.cumsum(size[used]), size[used])],
                                                 ["line_id", "home", "shingles"])

    texts = docs.select("text", F.xxhash64("doc", "copy").alias("home")).mapInArrow(read_again, "line_id long, home long, shingles array<long>")
    # Compared by their bits, the homes are no join key, and the next join needs no further shuffle of the shingles.
    texts = texts.withColumnRenamed("home", "read_at").join(wanted, "line_id").where(F.col("read_at").bitwiseXOR(F.col("home")) == 0).drop("home", "read_at")
    tiled = in_tiles(postings, ["token"], F.col("line_id"), TILE).join(texts, "line_id")
    tiled = tiled.repartition("token", "low", "high").sortWithinPartitions("token", "low", "high")
    return lines, sets, tiled.mapInArrow(_matches, LINKS)


def _bits(ids: DataFrame) -> np.ndarray:
    """A bit table of fixed size with a bit set for each of ``ids``."""
    pieces = 64

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            place = (batch.column(0).to_numpy().view(np.uint64) & np.uint64(SIEVE - 1)).astype(np.int64)
            for piece in np.unique(place % pieces).tolist():
                tables.setdefault(piece, np.zeros(SIEVE // pieces, bool))[place[place % pieces == piece] // pieces] = True
        for piece, table in tables.items():
            yield pa.RecordBatch.from_pydict({"piece": [piece], "bits": [np.packbits(table).tobytes()]})

    by_piece = ids.toDF("id").repartition(F.col("id").bitwiseAND(pieces - 1))
    bits = np.zeros((pieces, SIEVE // pieces // 8), np.uint8)
    for row in by_piece.mapInArrow(mark, "piece long, bits binary").collect():
        bits[row["piece"]] |= np.frombuffer(row["bits"], np.uint8)
    return bits


def _has_bit(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = (ids & np.uint64(SIEVE - 1)).astype(np.int64)
    piece, at = place % len(bits), place // len(bits)
    return bits[piece, at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 > 0


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds.

    Texts without such lines stay as they are, null ones included.  A document that had
    words and has none left holds nothing that is not elsewhere, and goes.
    """
    told_apart = _told_apart(docs)
    lines, sets, links = _linked(told_apart)
    repeated = _places(lines, _texts(sets, links)).where("earlier is not null")
    removed = repeated.groupBy(F.col("doc").alias("__doc"), F.col("copy").alias("__copy")).agg(F.collect_set("line").alias("__lines"))
    joined = told_apart.join(removed, ["__doc", "__copy"], "left")
    left = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("__lines", i.cast("long")))
    joined = joined.withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    has_words = F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")
    return joined.where(F.col("__lines").isNull() | has_words).select(*[F.col(f"`{c}`") for c in docs.columns])


def matching_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that matches another one, with its class."""
    return matching_lines(read_documents(spark, data_dir))
