"""Snapshots, catalog lines and listings on hand-built pages."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from whitespark.operators import catalog
from whitespark.sources import pages, snapshots

D1, D2, D3 = datetime.date(2026, 1, 5), datetime.date(2026, 1, 12), datetime.date(2026, 1, 19)

# Made-up listing page for the test.
PAGE = "\n".join([
    "# Catalog",
    "## Serums",
    "[![Acme - Glow Drops](https://img.example/1.jpg)\\\\",
    "\\\\",
    "Quicklook\\\\",
    "10.7K\\\\",
    "**$16.00 - $30.00**](https://shop.example/p1)",
    "#### [Night Balm](https://brand.example/2)",
    "Rich texture",
    "Old price$53.75New price$43.00",
    "## Masks",
    "[![Beta - Clay Mask](https://img.example/3.jpg)\\\\",
    "842\\\\",
    "**$12.50**](https://shop.example/p3)",
    "#### [Orphan Card](https://brand.example/4)",
    "## Next",
    "Old priceNew price$9.00",
])


def _snap(spark, rows):
    return spark.createDataFrame(rows, "slug string, snapshot_date date, url string, content string")


def test_extract_listings(spark):
    snaps = _snap(spark, [("s", D1, "https://www.shop.example/x", PAGE.replace("\n", "\r\n"))])
    got = sorted(tuple(r) for r in catalog.extract_listings(snapshots.snapshot_lines(snaps)).collect())
    assert got == sorted([
        ("s", D1, "retailer", "Acme", "Glow Drops", 16.0, 30.0, 10700, "Serums"),
        ("s", D1, "brand", None, "Night Balm", 43.0, 43.0, None, "Serums"),
        ("s", D1, "retailer", "Beta", "Clay Mask", 12.5, 12.5, 842, "Masks"),
    ])


def test_snapshot_lines_keep_blank_and_trailing_pieces(spark):
    snaps = _snap(spark, [("a", D1, "u", "x\r\n\ny\n"), ("b", D1, "u", "")])
    got = sorted((r.slug, r.line_number, r.content) for r in snapshots.snapshot_lines(snaps).collect())
    assert got == [("a", 1, "x\r"), ("a", 2, ""), ("a", 3, "y"), ("a", 4, ""), ("b", 1, "")]


def test_snapshot_names_and_quarantine(spark):
    files = spark.createDataFrame([
        ("good-source-2026-01-05.md", "u", "x" * 150, None),
        ("good-source-2026-01-12.md", "u", "short", None),
        ("bad-source-2026-13-01.md", "u", "x" * 150, None),
        ("Upper-2026-01-05.md", "u", "x" * 150, None),
        ("-lead-2026-01-05.md", "u", "x" * 150, None),
        ("plain-2026-1-5.md", "u", "x" * 150, None),
        ("notes-2026-01-05.txt", "u", "x", None),
    ], "file_name string, url string, content string, arrived_at timestamp")
    good = {(r.slug, r.snapshot_date) for r in snapshots.read_snapshots(files).collect()}
    assert good == {("good-source", D1), ("good-source", D2)}
    reasons = {r.file_name: r.reason for r in snapshots.snapshot_quarantine(files).collect()}
    assert reasons["good-source-2026-01-12.md"] == "too_short"
    assert reasons["notes-2026-01-05.txt"] == "bad_name"
    assert "good-source-2026-01-05.md" not in reasons and len(reasons) == 6


def test_line_changes_match_set_arithmetic(spark):
    contents = {D1: "a\nb\nc\n  \n", D2: "b\nc\nd\nd\n", D3: ""}
    snaps = _snap(spark, [("s", d, "u", c) for d, c in contents.items()])
    got = {r.snapshot_date: (r.previous_date, r.added, r.removed, r.kept)
           for r in catalog.snapshot_line_changes(snaps, snapshots.snapshot_lines(snaps)).collect()}

    def lines(c):
        return {x for x in c.replace("\r", "").split("\n") if x.strip(" ")}

    expected = {}
    dates = sorted(contents)
    for prev, cur in zip(dates, dates[1:]):
        a, b = lines(contents[cur]), lines(contents[prev])
        expected[cur] = (prev, len(a - b), len(b - a), len(a & b))
    assert got == expected


def test_price_history_skips_unchanged(spark):
    rows = [("s", "P", D1, 10.0), ("s", "P", D2, 10.0), ("s", "P", D3, 12.0), ("s", "Q", D2, 5.0)]
    listings = spark.createDataFrame(rows, "slug string, product_name string, snapshot_date date, low_price double")
    got = sorted((r.product_name, r.snapshot_date, r.previous_low_price)
                 for r in catalog.listing_price_history(listings).collect())
    assert got == [("P", D1, None), ("P", D3, 10.0), ("Q", D2, None)]


def test_error_snapshots_first_marker(spark):
    body = "Access Denied. You don't have permission to view this page. " * 3
    snaps = _snap(spark, [("s", D1, "u", body), ("t", D1, "u", "fine " * 40), ("u", D1, "u", "Page not found")])
    got = [tuple(r) for r in catalog.error_snapshots(snaps.withColumn("n_chars", F.length("content"))).collect()]
    assert got == [("s", D1, "access denied")]


def test_snapshot_pages_gate_and_rerun(spark):
    visible = "word " * 30
    fetches = spark.createDataFrame([
        (1, "a", "https://a.example", datetime.datetime(2026, 1, 5, 8), f"<p>{visible}</p>"),
        (2, "a", "https://a.example", datetime.datetime(2026, 1, 5, 9), "<script>var s='" + "x" * 200 + "';</script>"),
        (3, "b", "https://b.example", datetime.datetime(2026, 1, 5, 8), f"<h1>T</h1><p>{visible}</p>"),
        (4, "b", "https://b.example", datetime.datetime(2026, 1, 12, 8), f"<ul><li>{visible}</li></ul>"),
    ], "fetch_id long, slug string, url string, fetched_at timestamp, html string")
    root = os.path.join(tempfile.mkdtemp(prefix="snap-test-"), "snapshots")
    pages.write_snapshots(pages.snapshot_pages(fetches), root)
    first = {(r.slug, r.snapshot_date) for r in pages.read_stored_snapshots(spark, root).collect()}
    assert first == {("b", D1), ("b", D2)}
    rerun = spark.createDataFrame(
        [(5, "b", "https://b.example", datetime.datetime(2026, 1, 12, 10), f"<p>new {visible}</p>")],
        "fetch_id long, slug string, url string, fetched_at timestamp, html string")
    pages.write_snapshots(pages.snapshot_pages(rerun), root)
    stored = {(r.slug, r.snapshot_date): r.content for r in pages.read_stored_snapshots(spark, root).collect()}
    assert set(stored) == {("b", D1), ("b", D2)}
    assert stored[("b", D2)].startswith("new ")
    assert stored[("b", D1)].startswith("# T")


def _stored_pages(spark, root):
    return {(r.slug, r.snapshot_date): r.content for r in pages.read_stored_snapshots(spark, root).collect()}


def test_sources_share_the_folder_of_a_day(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    snaps = spark.range(300).selectExpr("concat('s', id) AS slug", "date'2026-01-05' + int(id % 2) AS snapshot_date", "'u' AS url",
                                        "timestamp'2026-01-05 08:00:00' AS fetched_at", "concat('page ', id) AS content")
    pages.write_snapshots(snaps, root)
    pages.write_snapshots(snaps.where("slug = 's4'").withColumn("content", F.lit("new")), root)
    assert _stored_pages(spark, root) == {(r.slug, r.snapshot_date): "new" if r.slug == "s4" else r.content for r in snaps.collect()}
    assert sum(len(folders) for _, folders, _ in os.walk(root)) == 2


def test_store_with_a_folder_for_each_source_is_carried_on(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    schema = "slug string, snapshot_date date, url string, fetched_at timestamp, content string"
    spark.createDataFrame([("a", D1, "u", None, "old"), ("b", D1, "u", None, "old"), ("a", D2, "u", None, "old")], schema).write.partitionBy(
        "snapshot_date", "slug").parquet(root)
    pages.write_snapshots(spark.createDataFrame([("a", D1, "u", None, "new")], schema), root)
    assert _stored_pages(spark, root) == {("a", D1): "new", ("b", D1): "old", ("a", D2): "old"}


def test_visible_text_drops_scripts_and_decodes(spark):
    df = spark.createDataFrame([("<p>A&amp;B&nbsp;&eacute;</p><script>x='</p>'</script><!-- c -->  z",)], "h string")
    assert df.select(pages.visible_text(F.col("h"))).first()[0] == "A&B é z"
