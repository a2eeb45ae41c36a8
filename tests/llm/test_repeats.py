"""Run detection against brute force, on made-up texts."""

import random

import pyarrow as pa

from whitespark.llm.repeats import describe_runs, find_runs, split_words, with_runs


def brute_force(words):
    """Every stretch of at least 24 words and three smallest periods that cannot be extended."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            part = words[start : start + length]
            if length >= max(24, 3 * period) and all(part[d:] != part[:-d] for d in range(1, period)):
                found.append((start, length, period))
            at += at == start or at + period < len(words)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng, letters, depth=3):
    """Words with repeats inside repeats, cut off at random places."""
    if not depth or rng.random() < 0.4:
        return [rng.choice(letters) for _ in range(rng.randint(1, rng.choice([3, 12, 40])))]
    part = repetitive(rng, letters, depth - 1)
    if rng.random() < 0.7:
        part = part * rng.randint(2, 7)
        part = part[: len(part) - rng.randint(0, len(part) // 4)]
    return part + (repetitive(rng, letters, depth - 1) if rng.random() < 0.5 else [])


def test_finds_exactly_the_runs_of_brute_force():
    rng, total = random.Random(7), 0
    for _ in range(12):
        texts = [repetitive(rng, "abcdefghijklmnop"[: rng.choice([1, 2, 3, 16])])[:400] for _ in range(50)]
        found = [[] for _ in texts]
        for row, *run in find_runs(split_words(pa.array([" ".join(t) for t in texts]))):
            found[row].append(tuple(run))
        expected = [brute_force(t) for t in texts]
        assert found == expected
        total += sum(map(len, expected))
    assert total > 300


def test_neighbouring_rows_do_not_join():
    assert find_runs(split_words(pa.array(["a b " * 11, "a b " * 11]))) == []
    assert find_runs(split_words(pa.array(["x", "a b " * 12, None]))) == [(1, 0, 24, 2)]


def test_collapsed_text_keeps_one_period(spark):
    texts = {0: None, 1: "", 2: " \n ", 3: "Say  it: " + "la la lo\n" * 9 + "End", 4: "A a " * 12, 5: "a " * 23}
    docs = spark.createDataFrame([(*x, "old") for x in texts.items()], "doc_id int, text string, RUNS string")
    rows = {r.doc_id: r for r in with_runs(docs).collect()}
    assert [rows[i].collapsed for i in range(6)] == ["", "", "", "Say it: la la lo End", "A a", " ".join("a" * 23)]
    assert [tuple(r) for r in rows[3].runs] == [(2, 27, 3)] and rows[5].runs == []


def test_very_long_text(spark):
    text = " ".join(map(str, range(200_000))) + " again and again" * 50_000
    row = with_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(r) for r in row.runs] == [(200_000, 150_000, 3)] and row.collapsed.endswith("199999 again and again")


def test_description_names_the_run_with_most_repeats(spark):
    many, few = "x y " * 20, " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(1, f"{few} {few} {few} {few} {many}"), (1, "plain"), (None, None)], "doc_id int, text string")
    rows = sorted(describe_runs(docs).collect(), key=lambda r: -r.n_runs)
    assert tuple(rows[0])[:6] == (1, 2, 40, 40, 2, 20_000)
    assert tuple(rows[1])[1:6] == tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert all(r.runs_sha256 and r.collapsed_sha256 for r in rows)
    assert describe_runs(docs.where("false")).count() == 0
