"""SimHash fingerprints, the Gray-order index and components against brute force."""

import numpy as np
import xxhash

from whitespark.llm import simhash
from whitespark.llm.components import component_roots


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\r\x0b\x0c":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, distance):
    roots = list(range(len(codes)))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i, a in enumerate(codes):
        for j in range(i):
            if bin(a ^ codes[j]).count("1") <= distance:
                roots[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(codes))]


def test_fingerprints():
    for text in (None, "", "  \n", "One", "a b c", "A B c d\x0be É é", "to be or not to be " * 50, "x y " * 40_000):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def clustered_codes(n, seed=3):
    """Codes in tight and loose clusters, so that chains form."""
    random = np.random.default_rng(seed)
    centres = [int(x) for x in random.integers(0, 1 << 63, 12)]
    codes = {0, (1 << 64) - 1}
    while len(codes) < n:
        code = centres[int(random.integers(12)) if random.random() < 0.6 else 0]
        for bit in random.integers(0, 64, int(random.integers(0, 9))).tolist():
            code ^= 1 << bit
        codes.add(code)
    return sorted(codes)


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    codes = clustered_codes(500)
    expected = components(codes, 4)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    for tile in (4096, 60):  # the small tile makes groups meet in pairs of tiles
        monkeypatch.setattr(simhash, "TILE", tile)
        table = spark.createDataFrame([(c,) for c in signed], "code long")
        links = simhash.fingerprint_links(table, 4)
        roots = {r.node: r.root for r in component_roots(links).collect()}
        got = [roots.get(c, c) for c in signed]
        assert len(set(zip(got, expected))) == len(set(got)) == len(set(expected))


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(900, 905), (905, 900), (7, 7)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {905: 900}


def test_document_components(spark):
    text = "the quick brown fox jumps over the lazy dog and runs far away from here " * 3
    rows = [(5, text), (3, text), (3, text), (9, None), (8, ""), (None, " "), (None, "alone one"), (1, "another short text entirely"), (2, text.upper())]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, Component_ID string, place int")
    got = simhash.with_components(simhash.with_fingerprints(docs)).collect()
    assert {(r.doc_id, r.text): r.component_id for r in got} == {
        (5, text): 2, (3, text): 2, (2, text.upper()): 2, (9, None): 8, (8, ""): 8, (None, " "): 8, (None, "alone one"): None, (1, rows[7][1]): 1}
    assert sorted((-1 if r.doc_id is None else r.doc_id) for r in got if r.is_first) == [-1, 1, 2, 8]
    assert simhash.with_components(simhash.with_fingerprints(docs.limit(0))).count() == 0
