"""Repeated lines against brute force."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa

from whitespark.llm import line_dedup


def shingle_set(line):
    words = re.findall(r"[^\W_]+", line.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(docs):
    places = sorted((-1 if i is None else i, n, shingle_set(line)) for i, text in docs for n, line in enumerate((text or "").split("\n")))
    found = {}
    for at, (doc, n, own) in enumerate(places):
        for other_doc, other_n, other in places[:at]:
            if own and (other_doc, other_n) != (doc, n) and len(own & other) >= 0.8 * len(own | other):
                found[doc, n] = (other_doc, other_n)
                break
    return found


def made_up_docs():
    """Made-up documents with equal lines, lines with single words replaced, and odd rows."""
    random = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [random.choice(vocabulary, int(n)).tolist() for n in random.integers(1, 90, 25)]
    docs = [(0, None), (1, ""), (2, "\n\n"), (3, "-- !!"), (None, "Top\nonly here five words now"), (4, "one two\nOne, two!\nthree")]
    for i in range(5, 70):
        lines = []
        for _ in range(int(random.integers(1, 5))):
            line = list(base[int(random.integers(len(base)))])
            if random.random() < 0.6:
                line[int(random.integers(len(line)))] = str(random.choice(vocabulary))
            if random.random() < 0.3:
                line = line[: max(1, len(line) - int(random.integers(0, 12)))]
            lines.append(" ".join(line))
        docs.append((i, "\n".join(lines)))
    return docs


def test_repeated_lines_equal_brute_force(spark, monkeypatch):
    docs = made_up_docs()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, line string, line_id int")
    expected = brute_force(docs)
    assert len(expected) > 60
    for tile in (512, 5):
        monkeypatch.setattr(line_dedup, "TILE", tile)
        got = {(-1 if r.doc_id is None else r.doc_id, r.line): (-1 if r.first_doc_id is None else r.first_doc_id, r.first_line)
               for r in line_dedup.repeated_lines(table).collect()}
        assert got == expected
    assert line_dedup.repeated_lines(table.limit(0)).count() == 0


def test_texts_lose_their_repeated_lines(spark):
    docs = made_up_docs()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, line string, line_id int")
    repeated = brute_force(docs)
    expected = {}
    for i, text in docs:
        kept = [line for n, line in enumerate((text or "").split("\n")) if (-1 if i is None else i, n) not in repeated]
        if text is None or text == "\n".join(kept) or any(map(shingle_set, kept)):
            expected[i] = text if text is None else "\n".join(kept)
    got = line_dedup.without_repeated_lines(table)
    assert got.columns == table.columns and {r.doc_id: r.text for r in got.collect()} == expected


def test_documents_with_equal_ids_or_none_keep_their_own_lines(spark):
    rows = [(None, "first own line\nthe common line\nalpha"), (None, "second own line\nbeta\nthe common line"), (None, "third own line\ngamma\ndelta"),
            (7, "same place\nepsilon"), (7, "same place\nzeta"), (7, "same place\ntheta"), (8, "eta\nthe common line"), (None, None), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [r.text for r in line_dedup.without_repeated_lines(table).collect()]
    words = sorted(line for text in got for line in (text or "").split("\n") if line)
    assert words == sorted({line for _, text in rows for line in (text or "").split("\n") if line})
    assert len(got) == len(rows) and got.count(None) == got.count("") == 1
    repeated = line_dedup.repeated_lines(table).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.first_doc_id) for r in repeated) == [(-1, None), (7, 7), (7, 7), (8, None)]


def test_classes_and_links_equal_brute_force(spark, monkeypatch):
    words = [f"v{i}" for i in range(46)]
    # The first two of these lines do not match each other; the third matches both.
    chain = [(100, " ".join(words[:40])), (101, " ".join(words[6:])), (102, " ".join(words[3:43]))]
    docs = [*made_up_docs(), *chain]
    places = {(-1 if i is None else i, n): tuple(re.findall(r"[^\W_]+", line.lower())) for i, text in docs for n, line in enumerate((text or "").split("\n"))}
    sets = {text: shingle_set(" ".join(text)) for text in places.values() if text}
    linked = {a: {b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    classes = {}
    for text in sets:
        reached, ahead = {text}, [text]
        while ahead:
            ahead = [b for a in ahead for b in linked[a] if b not in reached and not reached.add(b)]
        classes[text] = frozenset(reached)
    expected = {p: (len(linked[t]), {q for q, u in places.items() if u in classes[t]}) for p, t in places.items() if t}
    expected = {p: found for p, found in expected.items() if len(found[1]) > 1}
    assert [expected[i, 0][0] for i in (100, 101, 102)] == [1, 1, 2]
    for tile in (512, 5):
        monkeypatch.setattr(line_dedup, "TILE", tile)
        got = line_dedup.matching_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
        members = {}
        for r in got:
            members.setdefault(r.class_id, set()).add((-1 if r.doc_id is None else r.doc_id, r.line))
        assert {(-1 if r.doc_id is None else r.doc_id, r.line): (r.links, members[r.class_id]) for r in got} == expected


def test_long_near_copies_are_compared_in_bounded_memory():
    copies, words = 128, 2_000
    same = np.arange(1, words + 1)
    shingles = [np.append(same, words + 1 + np.arange(5 * i, 5 * i + 5)) for i in range(copies)]
    zero, number = [0] * copies, [*range(copies)]
    rows = {"token": [1] * copies, "low": zero, "high": zero, "side": zero, "line_id": number, "doc": number, "copy": zero, "line": zero}
    batch = pa.RecordBatch.from_pydict(rows | {"shingles": pa.array(shingles, pa.list_(pa.int64()))})
    tracemalloc.start()
    found = pa.Table.from_batches(line_dedup._matches(iter([batch]))).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [r["links"] for r in found] == [copies - 1] * copies and {r["root"] for r in found} == {0}
    assert [r["doc"] for r in sorted(found, key=lambda r: r["line_id"])] == [None] + [0] * (copies - 1)
    assert peak < 150 << 20
