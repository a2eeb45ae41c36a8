"""The whole pipeline on made-up documents."""

import random

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "found string, fingerprint string, toxicity string, leaks string, component_id string, is_first string")
OWN = {"found": "a", "fingerprint": "b", "toxicity": "c", "leaks": "d", "component_id": "e", "is_first": "f"}


def save(spark, folder, docs, benchmark, labels):
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), *OWN.values()) for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def stages(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns or name == "packing"
        kept[name] = docs.collect()
    return kept


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(3)
    text = lambda n=60: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    item, line = text(20), text(25)
    docs = [(i, text()) for i in range(100)]
    docs += [(200, docs[7][1]), (201, f"{text()} {item} {text()}"), (202, f"{text()}\n{line}"), (203, f"{line}\n{text()}"), (204, "word alone"),
             (None, text()), (None, text()), (205, None), (206, "")]
    save(spark, str(tmp_path), docs, [(1, item), (2, "word"), (3, None)], [(i, 1, 0) for i in range(50)])
    kept = stages(spark, str(tmp_path))
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    assert len(ids["toxicity"]) == len(docs)
    lines = {r.doc_id: r.text for r in kept["line dedup"]}
    assert 200 not in lines and lines[202].endswith(line) and line not in lines[203]
    assert set(ids["near duplicates"]) - set(ids["benchmark decontamination"]) == {201}
    assert ids["benchmark decontamination"].count(None) == 2 and 204 in ids["benchmark decontamination"]
    assert all({c: r[c] for c in OWN} == OWN for r in kept["benchmark decontamination"])
    assert set(ids["packing"]) == set(ids["benchmark decontamination"])


def test_empty_tables(spark, tmp_path):
    save(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
