"""Toxicity scores, license notices and benchmark leaks on made-up texts."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from whitespark.llm import decontamination, licenses, toxicity

WORDS = [f"w{i}" for i in range(300)]


def text(random, n):
    return " ".join(random.choice(WORDS, n))


def test_held_out_accuracy(spark):
    random = np.random.default_rng(1)
    docs, labels = [(None, "vile"), (90_000, None), (90_001, "")], []
    for i in range(1500):
        toxic = random.random() < 0.2
        docs.append((i, text(random, 40) + (" Vile, rotten vileness!" if toxic else "")))
        if i % 3:
            labels.append((i, int(toxic)))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, Toxicity string")
    answers = spark.createDataFrame([*labels, (None, 1), (5, None), (99_999, 1)], "doc_id long, toxic int")
    classifier = toxicity.learn_toxicity(table, answers)
    got = toxicity.with_toxicity(table, classifier).withColumn("held_out", toxicity.held_out(F.col("doc_id"))).collect()
    judged = [(r.toxicity >= toxicity.THRESHOLD) == ("vile" in (r.text or "").lower()) for r in got if r.held_out]
    assert len(got) == len(docs) and np.mean(judged) > 0.97
    assert all(0 <= r.toxicity <= 1 for r in got)
    none = toxicity.learn_toxicity(table.limit(0), answers.limit(0))
    assert toxicity.with_toxicity(table, none).agg(F.max("toxicity")).first()[0] < 0.5


def test_features_count_repeated_words_and_beginnings():
    column = pa.array(["stained stainless STAINED glass", None, "", "stained", "on on on on on"])
    found, row = toxicity.features(column)
    pairs = set(zip(row.tolist(), found.tolist()))
    assert len(pairs) == len(row)  # nothing repeats
    # Words: stained twice, stainless, glass.  Beginnings: stain three times, glass, stained twice, stainle.
    # Of three occurrences the first two count, of five the fourth too.
    assert np.bincount(row, minlength=5).tolist() == [4 + 3 + 3, 0, 0, 3, 3]
    assert {f for r, f in pairs if r == 3} < {f for r, f in pairs if r == 0}


def test_risk_and_slopes_follow_the_formula():
    random, prior = np.random.default_rng(4), 0.3
    tables = [random.random((n, 5)) < 0.4 for n in (7, 11)]
    sets = tuple((np.nonzero(t)[1], np.nonzero(t)[0], len(t)) for t in tables)
    point = random.normal(size=6)

    def expected(weights):
        toxic, unlabelled = (t @ weights[:5] + weights[5] for t in tables)
        loss = lambda margins: np.log(1 + np.exp(margins)).mean()
        return prior * loss(-toxic), loss(unlabelled) - prior * loss(toxic)

    found = toxicity.risk(sets, point[:5], point[5], prior)
    assert np.allclose(found[:2], expected(point))
    for i, step in enumerate(np.eye(6) * 1e-5):
        slopes = (np.array(expected(point + step)) - expected(point - step)) / 2e-5
        assert np.allclose([found.toxic_slope[i], found.harmless_slope[i]], slopes, atol=1e-7)


def test_labels_may_name_toxic_texts_only(spark):
    random = np.random.default_rng(5)
    docs = [(i, text(random, 40) + (" vile rotten vileness" if i % 5 == 0 else "")) for i in range(1500)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 1500, 10)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(table, toxicity.learn_toxicity(table, labels)).collect()
    assert np.mean([(r.toxicity >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0) for r in scored]) > 0.97


def named(*texts):
    return [[n["license"] for n in notices] for notices in licenses.Templates(licenses.TEMPLATES).notices(pa.array(texts)).to_pylist()]


def test_relatives_are_told_apart():
    """Every template, alone and inside other text, is reported under its own license only."""
    for name, notices in licenses.TEMPLATES.items():
        for notice in notices:
            notice = notice.replace("*", "")
            assert named(notice, f"first {notice} then\n{notice.upper()}") == [[name], [name, name]]
    unknown = ["Licensed under CC BY-XY 4.0.", "This work is licensed under the GNU General Public License, version 9.", "Released under the Other License."]
    assert named(*unknown) == [[], [], []]


def test_changed_words_are_tolerated_except_in_the_name():
    """By brute force, each word of each template replaced in turn."""
    for name, notices in licenses.TEMPLATES.items():
        for notice in notices:
            fixed, words = False, []
            for part in notice.split("*"):
                words += [(word, fixed) for word in part.split()]
                fixed = not fixed
            texts = [" ".join("other" if i == at else w for i, (w, _) in enumerate(words)) for at in range(len(words))]
            for (word, in_name), found in zip(words, named(*texts)):
                if in_name:
                    assert name not in found
                elif len(words) > 8:
                    assert found == [name], (word, notice)


def test_license_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    mit = licenses.TEMPLATES["MIT"][1]
    changed = mit.replace("free of charge, ", "").replace("copies of the Software", "copies of this fine Software")
    rows = [(1, f"é {notice} and {notice}"), (2, f"before\n{changed}\nafter"), (3, None), (4, ""), (5, "under the License of nobody"), (None, "Released under the MIT License.")]
    got = licenses.with_licenses(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, Licenses int")).collect()
    found = {r.doc_id: [(n.license, n.template, r.text[n.start : n.end]) for n in r.licenses] for r in got}
    assert found == {1: [("Apache-2.0", 0, notice[:-1])] * 2, 2: [("MIT", 1, changed[:-1])], 3: [], 4: [], 5: [], None: [("MIT", 0, "Released under the MIT License")]}


def test_very_long_texts(spark):
    long = "some words of no interest " * 100_000
    table = spark.createDataFrame([(1, f"{long}Released under the MIT License. {long}")], "doc_id long, text string")
    row = toxicity.with_toxicity(licenses.with_licenses(table), toxicity.Classifier(np.zeros(0, np.uint64), np.zeros(0), 0.0)).first()
    assert [(n.license, n.start) for n in row.licenses] == [("MIT", len(long))] and row.toxicity == 0.5


def test_each_notice_line_is_found():
    lines = {"Apache-2.0": "Licensed under the Apache License, Version 2.0.", "MIT": "Released under the MIT License.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
             "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.", "All-Rights-Reserved": "All rights reserved."}
    got = licenses.Templates(licenses.TEMPLATES).notices(pa.array([f"Some text.\n{line}" for line in lines.values()])).to_pylist()
    assert [[n["license"] for n in notices] for notices in got] == [[name] for name in lines]


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0, *itertools.accumulate(range(len(b)), lambda left, j: max(left, row[j + 1], row[j] + (x == b[j])), initial=0)][1:]
    return row[-1]


def test_alignment_equals_longest_common_subsequence():
    random = np.random.default_rng(3)
    for _ in range(60):
        a, b = (random.integers(1, 6, int(random.integers(1, 14))).astype(np.uint64) for _ in range(2))
        band = 20  # wider than both
        result = licenses.align(a, np.append(np.zeros(band, np.uint64), b), band)
        assert result.matched == longest_common(a.tolist(), b.tolist())


def test_seeds_tolerate_two_replaced_words():
    for replaced in itertools.combinations(range(13), 2):
        assert any(not {at + offset for offset in mask} & set(replaced) for mask in decontamination.MASKS for at in range(13 - max(mask)))


def most_equal(equal):
    """By brute force, the most equal words of a stretch with at most one in five replaced."""
    stretches = (equal[i:j] for i in range(len(equal)) for j in range(i + 1, len(equal) + 1))
    return max((sum(s) for s in stretches if 5 * sum(s) >= 4 * len(s)), default=0)


def test_overlaps_with_replaced_words_equal_brute_force():
    random = np.random.default_rng(11)
    for size in range(14, 26):
        item = [f"item{i}" for i in range(size)]
        patterns = [c for n in (1, 2) for c in itertools.combinations(range(size), n)]
        patterns += [random.choice(size, int(random.integers(3, 7)), replace=False).tolist() for _ in range(300)]
        texts, expected = [], []
        for replaced in patterns:
            matched = most_equal([i not in replaced for i in range(size)])
            texts.append(" ".join(["before", *("other" if i in replaced else word for i, word in enumerate(item)), "after"]))
            expected.append([matched] if matched >= 13 else [])
        benchmark = decontamination.Benchmark([7], [" ".join(item)])
        got = benchmark.leaks(pa.array(texts), benchmark.sieve()).to_pylist()
        assert [[leak["matched"] for leak in leaks] for leaks in got] == expected


def test_short_items_are_found_whole():
    items = ["one", "one two three four five", "a b c d e f g", "a b c d e f g h"]
    benchmark = decontamination.Benchmark(list(range(4)), items)
    got = benchmark.leaks(pa.array(["x One, two three four five. One y", "a b c d e f g h", "one two x three four five", "a b c d e f x", None]), benchmark.sieve()).to_pylist()
    assert [[(x["item_id"], x["matched"]) for x in leaks] for leaks in got] == [[(0, 1), (1, 5)], [(2, 7), (3, 8)], [(0, 1)], [], []]


def test_benchmark_leaks(spark, monkeypatch):
    random = np.random.default_rng(6)
    items = [text(random, n) for n in (30, 13, 10, 5)]
    words = items[0].split()
    words[4], words[15], words[22] = "other", "words", "here"  # 27 of 30 words are equal
    rows = [(1, f"É {items[0].upper()}. end"), (2, f"{text(random, 50)} {' '.join(words)} x"), (3, " ".join(items[0].split()[:12])), (4, items[2]),
            (5, items[2][:-4]), (6, None), (7, ""), (None, f"{items[1]} {items[0]}"), (8, items[3]), (9, text(random, 4000))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, "")], "item_id long, text string")
    expected = {1: [(0, 30)], 2: [(0, 27)], 3: [], 4: [(2, 10)], 5: [], 6: [], 7: [], None: [(0, 30), (1, 13)], 8: [(3, 5)], 9: []}
    for size in (20_000_000, 60):  # the small size searches the benchmark in several parts
        monkeypatch.setattr(decontamination, "PART_CHARS", size)
        got = decontamination.with_leaks(table, benchmark).collect()
        assert {r.doc_id: sorted((x.item_id, x.matched) for x in r.leaks) for r in got} == expected
    whole = next(r for r in got if r.doc_id == 1)
    assert whole.text[whole.leaks[0].start : whole.leaks[0].end] == items[0].upper()
    assert decontamination.with_leaks(table, benchmark.limit(0)).agg(F.max(F.size("leaks"))).first()[0] == 0
