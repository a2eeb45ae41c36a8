"""Stored tables: what readers see before, during and after a build, and the catalog built from files."""

import os

import pytest
from pyspark.sql import functions as F

from whitespark.operators import catalog as catalog_operators
from whitespark.plans import catalog, warehouse
from whitespark.plans.model import ReviewModel
from whitespark.session import named_dir
from whitespark.sources.published import Build, open_published
from whitespark.sources.reviews import read_reviews_csv
from whitespark.sources.snapshots import snapshot_files_from_dir
from whitespark.sources.tables import snapshot_files


def test_readers_see_whole_builds_only(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        open_published(spark, root)
    first = Build(spark, root)
    first.store("a", spark.range(5).withColumn("x", F.when(F.col("id") > 1, 1)), ["x"])
    first.store("b", spark.range(0))
    opened = first.publish()
    assert first.row_counts == {"a": 5, "b": 0} and first.null_counts == {("a", "x"): 2}

    failed = Build(spark, root)
    failed.store("a", spark.range(7))  # stops before its second table
    assert {name: t.count() for name, t in open_published(spark, root).items()} == {"a": 5, "b": 0}

    second = Build(spark, root)
    second.store("a", spark.range(9))
    second.publish()
    assert {name: t.count() for name, t in open_published(spark.newSession(), root).items()} == {"a": 9}
    assert opened["a"].count() == 5


def test_results_stay_readable_while_others_are_made(spark, sf0001):
    """Two quality results and two builds, read in the order they were asked for."""
    unique, related = warehouse.unique_violations(spark, sf0001), warehouse.relationship_violations(spark, sf0001)
    unique.collect(), related.collect()
    builds = [warehouse.build_review_marts_job(spark, sf0001) for _ in range(2)]
    assert builds[0].collect() == builds[1].collect()


def test_row_counts_of_a_build(spark, sf0001, tmp_path):
    model = ReviewModel(spark, sf0001)
    odd = model.raw.limit(40).withColumns({"product_id": F.lit(None).cast("string"), "author_id": F.lit("made up")})
    model = ReviewModel(spark, sf0001, raw=model.raw.unionByName(odd))
    counts = {r.table_name: (r.row_count, r.stored) for r in warehouse.build_review_marts(model, str(tmp_path)).collect()}
    fresh = ReviewModel(spark, sf0001, raw=model.raw)
    assert counts == {name: (getattr(fresh, name).count(), name not in warehouse.VIEWS) for name in (*warehouse.VIEWS, *warehouse.STAR, *warehouse.MARTS)}
    assert spark.table("stg_reviews").count() == counts["stg_reviews"][0]


def test_nulls_counted_while_writing_equal_a_scan(spark, sf0001):
    build, suite = warehouse.build_tables(spark, sf0001)
    counted = warehouse.quality.counted_nulls(spark, build.null_counts, suite)
    scanned = warehouse.quality.not_null_violations(build.tables, suite)
    assert sorted(counted.collect()) == sorted(scanned.collect()) and counted.where("failures > 0").count() > 0


def test_files_keep_marks_and_line_ends(spark, tmp_path):
    contents = {"a b+c%20-2026-01-05.md": "﻿x\r\ny\n", "Empty.md": "", "é-2026-01-05.md": "text"}
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    listing = spark.createDataFrame([(n, f"https://{i}.example", None) for i, n in enumerate(contents)] + [("gone.md", None, None)],
                                    "file_name string, url string, arrived_at timestamp")
    found = {r.file_name: (r.url, r.content) for r in snapshot_files_from_dir(spark, str(tmp_path), listing).collect()}
    assert found == {n: (f"https://{i}.example", c) for i, (n, c) in enumerate(contents.items())} | {"gone.md": (None, "")}


def test_catalog_refresh_stores_every_table(spark, sf0001, tmp_path):
    files, root = snapshot_files(spark, sf0001), str(tmp_path)
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in catalog.refresh_catalog(files, root).collect()}
    tables = open_published(spark.newSession(), root)
    for name in ("read_snapshots", "snapshot_quarantine", "error_snapshots", "extract_listings", "listing_price_history", "price_ladder",
                 "source_index", "snapshot_lines"):
        expected = getattr(catalog, name)(spark, sf0001)
        assert counts[name] == expected.count() and tables[name].exceptAll(expected).count() == 0
    assert len(counts) == 8


def test_catalog_lines_are_found_by_name(spark, sf0001):
    stored = catalog.snapshot_lines(spark, sf0001)
    again = catalog.snapshot_lines(spark, sf0001)
    assert catalog.open_catalog_lines(spark.newSession(), sf0001).count() == stored.count() == again.count() > 0


def test_pages_of_other_days_stay(spark, sf0001, tmp_path):
    """A rerun with one fetch replaces that day of that source only."""
    data = tmp_path / "data"
    fetches = spark.read.parquet(f"{sf0001}/page_fetches.parquet")
    fetches.write.parquet(str(data / "page_fetches.parquet"))
    before = {(r.slug, r.snapshot_date): r.fetched_at for r in catalog.snapshot_pages(spark, str(data)).collect()}
    slug, day = min(before)
    later = fetches.where((F.col("slug") == slug) & (F.to_date("fetched_at") == F.lit(day))).withColumn(
        "fetched_at", F.col("fetched_at").cast("date").cast("timestamp") + F.expr("interval 23 hours 59 minutes"))
    later.write.mode("overwrite").parquet(str(data / "page_fetches.parquet"))
    after = {(r.slug, r.snapshot_date): r.fetched_at for r in catalog.snapshot_pages(spark, str(data)).collect()}
    assert after.keys() == before.keys() and {k for k in after if after[k] != before[k]} == {(slug, day)}


def test_searches_share_an_index(spark, sf0001):
    lines, rules = catalog.stg_catalog(spark, sf0001).collect(), ReviewModel(spark, sf0001).rules
    index = catalog.index_catalog(spark, sf0001)
    for theme in rules.theme_labels:
        terms = {t.lower() for t in rules.terms_of("theme", theme)}
        scored = [(-sum(t in r.content_text.lower() for t in terms), r.source_name, r.line_number, r.content_text) for r in lines]
        expected = sorted(s for s in scored if s[0])[:10]
        found = catalog.search_evidence(spark, sf0001, theme, index).orderBy("position").collect()
        assert [(-r.score, r.source_name, r.line_number, r.content_text) for r in found] == expected
    assert catalog_operators.search_index(index, []).count() == 0


def test_many_exports_need_few_jobs(spark, tmp_path):
    """Files with two headers; a made-up export of 120 files needs as many jobs as one of 12."""
    jobs = {}
    for files in (12, 120):
        folder = tmp_path / str(files)
        folder.mkdir()
        for i in range(files):
            text = f'rating,"Author_ID",more\n{i % 5}.0,"a\n{i}",x\n' if i % 2 else f"author_id,rating\n{i},\n"
            (folder / f"part {i}.csv").write_text(text)
        spark.sparkContext.setJobGroup(f"exports-{files}", "")
        rows = read_reviews_csv(spark, str(folder)).select("author_id", "rating").collect()
        jobs[files] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"exports-{files}"))
        assert {tuple(r) for r in rows} == {(f"a\n{i}", i % 5) if i % 2 else (str(i), None) for i in range(files)}
    assert jobs[120] <= jobs[12] + 4  # long lists of files are listed by a job of their own
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_places_differ_by_source(spark):
    assert named_dir(spark, "x", "/a/") == named_dir(spark, "x", "/a") != named_dir(spark, "x", "/b")
    assert os.path.basename(named_dir(spark, "x")) == "x"
