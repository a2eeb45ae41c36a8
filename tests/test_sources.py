"""Export files with differing headers, and page conversion."""

from pyspark.sql import functions as F

from whitespark.sources.pages import html_to_markdown, visible_text
from whitespark.sources.reviews import read_reviews_csv


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('extra,rating,author_id,review_text\nx,5,1,"two\nlines, ""quoted"""\n')
    (tmp_path / "b.csv").write_text("author_id,product_id,rating\n2,P1,4.0\n")
    rows = sorted(read_reviews_csv(spark, str(tmp_path)).collect(), key=lambda r: r.author_id)
    assert [(r.author_id, r.rating, r.product_id, r.review_text) for r in rows] == [("1", 5, None, 'two\nlines, "quoted"'), ("2", 4, "P1", None)]


def test_pages_keep_links_and_survive_bad_references(spark):
    pages = ["<nav><a class=x href='/one'>One</a> <a href=/two>Two</a></nav>", "<p>a<b>b</b>c</p>", f"&#{'9' * 5000};"]
    table = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    first, second, bad = table.select(html_to_markdown(F.col("html")).alias("md"), visible_text(F.col("html")).alias("seen")).collect()
    assert "[One](/one)" in first.md and "[Two](/two)" in first.md
    assert second.seen == "abc" and bad.md is None and bad.seen is None
