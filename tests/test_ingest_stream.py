"""Loading the review export and the incremental snapshot line ingest."""

import datetime
import os
import tempfile

from whitespark.sources.reviews import ingest_reviews, write_reviews_csv
from whitespark.sources.snapshots import read_snapshots, snapshot_lines
from whitespark.sources.tables import REVIEW_SCHEMA, SNAPSHOT_FILE_SCHEMA
from whitespark.streaming.snapshot_lines import read_line_table, run_snapshot_line_ingest


def test_csv_round_trip_and_conforming(spark):
    long_text = "é" * 5001
    rows = [
        ("1", 5, "1.0", 'He said "wow", then left\r\nnext line', "", " padded ", None, "P1", "N", "Lumièra ", 25.0, "2020-01-01"),
        ("2", None, "0", long_text, "t" * 600, "", "oily", "P2", "n" * 501, "B", None, "unknown"),
        ("2", None, "0", long_text, "t" * 600, "", "oily", "P2", "n" * 501, "B", None, "unknown"),
    ]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    root = tempfile.mkdtemp(prefix="ingest-test-")
    write_reviews_csv(df.repartition(2), os.path.join(root, "csv"))
    target = os.path.join(root, "raw")
    ingest_reviews(spark, os.path.join(root, "csv"), target)
    got = sorted(ingest_reviews(spark, os.path.join(root, "csv"), target).collect(), key=lambda r: r.author_id)
    assert len(got) == 3
    first = got[0]
    assert first.review_text == 'He said "wow", then left\r\nnext line'
    assert first.review_title is None and first.skin_tone == " padded " and first.brand_name == "Lumièra "
    second = got[1]
    assert len(second.review_text) == 5000 and len(second.review_title) == 500 and len(second.product_name) == 500
    assert second.skin_tone is None and second.rating is None and second.is_recommended == "0"


def _files(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_FILE_SCHEMA)


def test_stream_restarts_without_loss_or_repeats(spark):
    body = "line one\nline two\n" + "x" * 120
    t0 = datetime.datetime(2026, 1, 5, 7)
    waves = [
        [("src-a-2026-01-05.md", "u", body, t0), ("src-a-2026-01-12.md", "u", "short", t0)],
        [("src-b-2026-01-05.md", "u", body + "\nmore", t0), ("bad-name.md", "u", body, t0)],
        [("src-a-2025-12-29.md", "u", body, t0), ("src-c-2026-02-30.md", "u", body, t0)],
    ]
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "lines", "ckpt"))
    for i, wave in enumerate(waves):
        _files(spark, wave).write.mode("append").parquet(landing)
        run_snapshot_line_ingest(spark, landing, table, ckpt, max_files_per_trigger=1 if i == 1 else None)
    run_snapshot_line_ingest(spark, landing, table, ckpt)
    got = sorted(tuple(r) for r in read_line_table(spark, table).select(
        "slug", "snapshot_date", "line_number", "content").collect())
    everything = _files(spark, [f for w in waves for f in w])
    from pyspark.sql import functions as F

    expected = sorted(tuple(r) for r in snapshot_lines(read_snapshots(everything).where(F.col("n_chars") >= 100))
                      .select("slug", "snapshot_date", "line_number", "content").collect())
    assert got == expected and len(got) == len(set(got))
