"""Fetched HTML pages to dated markdown snapshots.

HTML is converted with a chain of regular-expression rewrites that run in
the JVM: scripts, styles and comments are removed first (a ``</p>`` inside a
script string cannot end a paragraph), block tags become markdown, and the
remaining tags are dropped.  Only decoding character entities needs the
Python standard library; it runs as a vectorised pandas UDF over Arrow
batches.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.session import stored

_INVISIBLE = r"(?is)<script\b[^>]*>.*?(</script\s*>|\z)|<style\b[^>]*>.*?(</style\s*>|\z)|<!--.*?(-->|\z)"
_HEAD = r"(?is)<head\b[^>]*>.*?(</head\s*>|\z)"
_TAG = r"(?s)<[A-Za-z/!?][^>]*>"


@pandas_udf(T.StringType())
def decode_entities(text: pd.Series) -> pd.Series:
    """HTML character references (named and numeric) decoded; NULL stays NULL, and a text
    with a reference that cannot be decoded becomes NULL."""
    return text.map(_unescape)


# Else Spark converts a page again for each filter on the result.
decode_entities = decode_entities.asNondeterministic()


def _unescape(text: str | None) -> str | None:
    try:
        return html.unescape(text) if isinstance(text, str) else None
    except ValueError:  # a number of thousands of digits
        return None


def visible_text(page: Column) -> Column:
    """Text a reader sees: scripts, styles and comments removed, tags removed,
    entities decoded, white space runs made one space, trimmed."""
    stripped = F.regexp_replace(F.regexp_replace(F.coalesce(page, F.lit("")), _INVISIBLE, ""), _TAG, "")
    return F.trim(F.regexp_replace(decode_entities(stripped), r"(?U)\s+", " "))


def html_to_markdown(page: Column) -> Column:
    """Markdown for an HTML page: headings, links, images, lists, emphasis and
    paragraphs are kept; everything else is reduced to its text."""
    md = F.coalesce(page, F.lit(""))
    md = F.regexp_replace(md, _INVISIBLE, "")
    md = F.regexp_replace(md, _HEAD, "")
    md = F.regexp_replace(md, r"\r\n?", "\n")
    md = F.regexp_replace(md, r"(?is)<img\b[^>]*?alt=\"([^\"]*)\"[^>]*?src=\"([^\"]*)\"[^>]*>", "![$1]($2)")
    md = F.regexp_replace(md, r"(?is)<img\b[^>]*?src=\"([^\"]*)\"[^>]*?alt=\"([^\"]*)\"[^>]*>", "![$2]($1)")
    md = F.regexp_replace(md, r"(?is)<a\b[^>]*?\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))[^>]*>(.*?)</a\s*>", "[$4]($1$2$3)")
    for level in range(6, 0, -1):
        md = F.regexp_replace(md, rf"(?is)<h{level}\b[^>]*>\s*", "\n\n" + "#" * level + " ")
        md = F.regexp_replace(md, rf"(?is)\s*</h{level}\s*>", "\n\n")
    md = F.regexp_replace(md, r"(?is)<li\b[^>]*>\s*", "\n- ")
    md = F.regexp_replace(md, r"(?is)<(b|strong)\b[^>]*>(.*?)</(b|strong)\s*>", "**$2**")
    md = F.regexp_replace(md, r"(?is)<(i|em)\b[^>]*>(.*?)</(i|em)\s*>", "*$2*")
    md = F.regexp_replace(md, r"(?is)<br\s*/?>", "\n")
    md = F.regexp_replace(md, r"(?is)</?(p|div|article|section|nav|ul|ol|footer|header|main|table|tr)\b[^>]*>", "\n\n")
    md = F.regexp_replace(md, _TAG, "")
    md = decode_entities(md)
    md = F.regexp_replace(md, r"[ \t]+\n", "\n")
    md = F.regexp_replace(md, r"\n{3,}", "\n\n")
    return F.trim(F.regexp_replace(md, r"^\s+|\s+$", ""))


def latest_fetch_per_day(fetches: DataFrame) -> DataFrame:
    """The latest fetch of each source per fetch day (greatest time, then id).

    Fetches logged twice are identical rows, so they tie with themselves and
    need no separate deduplication.  One max() over a struct per (slug, day)
    group, reduced per partition before the shuffle."""
    key = F.struct("fetched_at", "fetch_id", "url", "html")
    return (
        fetches.select("slug", F.to_date("fetched_at").alias("snapshot_date"), "fetched_at", "fetch_id", "url", "html")
        .groupBy("slug", "snapshot_date").agg(F.max(key).alias("_f"))
        .select("slug", "snapshot_date", F.col("_f.url").alias("url"), F.col("_f.fetched_at").alias("fetched_at"),
                F.col("_f.html").alias("html"))
    )


def snapshot_pages(fetches: DataFrame, config: AnalysisConfig = DEFAULT) -> DataFrame:
    """Dated markdown snapshots: one per source and fetch day whose latest
    fetch shows at least ``min_page_chars`` characters of visible text.  A
    short latest fetch drops the day; it is never filled from an earlier
    fetch.  A page whose conversion yields nothing is skipped."""
    chosen = latest_fetch_per_day(fetches)
    kept = chosen.where(F.length(visible_text(F.col("html"))) >= config.min_page_chars)
    return kept.select(
        "slug", "snapshot_date", "url", "fetched_at", html_to_markdown(F.col("html")).alias("content")
    ).where(F.col("content").isNotNull())


STORED_SNAPSHOT_SCHEMA = "url string, fetched_at timestamp, content string, snapshot_date date, slug string"


def write_snapshots(snapshots: DataFrame, root: str) -> None:
    """Store snapshots in one folder per day, so that more sources make no more folders.

    A same-day rerun replaces the snapshots of the sources being written: what the
    store has of other sources on those days is written again with them, and dynamic
    partition overwrite leaves every other day as it is.  A store that still has a
    folder for each source is brought into this form as a whole."""
    spark = snapshots.sparkSession
    try:
        earlier = read_stored_snapshots(spark, root)
    except AnalysisException:  # there is no store yet
        pass
    else:
        snapshots = stored(snapshots, "new-snapshots")
        by_source = "/slug=" in (earlier.select(F.input_file_name()).first() or [""])[0]
        if not by_source:
            days = [row[0] for row in snapshots.select("snapshot_date").distinct().collect()]
            earlier = earlier.where(F.col("snapshot_date").isin(days) | F.col("snapshot_date").isNull())
        written = snapshots.select(F.col("snapshot_date").alias("day"), F.col("slug").alias("source")).distinct()
        replaced = F.col("snapshot_date").eqNullSafe(F.col("day")) & F.col("slug").eqNullSafe(F.col("source"))
        snapshots = snapshots.unionByName(earlier.join(written, replaced, "left_anti"))
    (
        snapshots.hint("rebalance", F.col("snapshot_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(root)
    )


def read_stored_snapshots(spark, root: str) -> DataFrame:
    """Snapshots stored by ``write_snapshots``; the day is typed by the schema, not
    guessed from folder names."""
    return spark.read.schema(STORED_SNAPSHOT_SCHEMA).parquet(root).select(
        "slug", "snapshot_date", "url", "fetched_at", "content")
