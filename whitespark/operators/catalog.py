"""Catalog analytics over snapshots and catalog lines.

Line-level work that needs neighbouring lines (a listing card spans several
lines) uses windows partitioned by one snapshot, so a window never holds
more than one page; everything else is grouping and exact joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whitespark.config import DEFAULT, AnalysisConfig
from whitespark.functions.matcher import any_of, term_ids
from whitespark.functions.text import unicode_lower
from whitespark.sources.rules import RuleSet


def source_index(snapshots: DataFrame) -> DataFrame:
    """Per source: site of the latest snapshot, snapshot count, first and latest
    date and the latest snapshot's length."""
    latest = F.max(F.struct("snapshot_date", "url", "n_chars")).alias("_latest")
    grouped = snapshots.groupBy("slug").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("latest_date"),
        latest,
    )
    host = F.lower(F.try_parse_url(F.col("_latest.url"), F.lit("HOST")))
    return grouped.select(
        "slug",
        F.regexp_replace(host, r"^www\.", "").alias("site"),
        "snapshot_count", "first_date", "latest_date",
        F.col("_latest.n_chars").alias("latest_length"),
    )


def error_snapshots(snapshots: DataFrame, config: AnalysisConfig = DEFAULT,
                    markers: Sequence[str] | None = None) -> DataFrame:
    """Snapshots that pass the length gate but contain an error-page marker;
    the first listed marker found is reported."""
    markers = list(markers if markers is not None else config.error_markers)
    lowered = unicode_lower(F.col("content"))
    found = None
    for m in markers:
        hit = F.contains(lowered, F.lit(m.lower()))
        found = F.when(hit, F.lit(m)) if found is None else found.when(hit, F.lit(m))
    if found is None:
        found = F.lit(None).cast("string")
    return snapshots.where(F.col("n_chars") >= config.min_page_chars).select(
        "slug", "snapshot_date", found.alias("marker")).where(F.col("marker").isNotNull())


# Listing card patterns (markdown as stored in snapshots).
_RETAIL_START = r"^\[!\[((?:(?!\]\().)*? - .*?)\]\("
_RETAIL_PRICE = r"\*\*\$([0-9][0-9,]*(?:\.[0-9]+)?)(?: - \$([0-9][0-9,]*(?:\.[0-9]+)?))?\*\*\]\("
_REVIEW_COUNT = r"^([0-9]+(?:\.[0-9]+)?)([KM]?)\\\\$"
_BRAND_START = r"^#### \[(.*?)\]\("
_BRAND_PRICE = r"^Old price(?:\$[0-9][0-9,]*(?:\.[0-9]+)?)?New price\$([0-9][0-9,]*(?:\.[0-9]+)?)"


def _money(text: Column) -> Column:
    return F.regexp_replace(text, ",", "").try_cast("double")


def extract_listings(lines: DataFrame) -> DataFrame:
    """Product listing cards of every snapshot.

    Retailer cards run from an image-link line ``[![BRAND - NAME](`` to the
    next line holding the bold price; the review count is the first count
    line in between (``10.7K`` is 10,700).  Brand cards are a level-4 heading
    link followed, before the next card or heading, by an old/new price
    line.  The category is the nearest earlier level-2 heading."""
    text = F.regexp_replace(F.col("content"), "\r", "")
    tagged = lines.select("slug", "snapshot_date", "line_number", text.alias("t"))
    t = F.col("t")
    is_retail = t.rlike(_RETAIL_START)
    is_brand = t.rlike(_BRAND_START)
    is_heading = t.rlike("^#{1,6} ")
    ln = F.col("line_number")
    # Both frames grow from the page's start in their own direction, so each
    # is evaluated incrementally: "nearest following" is the last non-NULL
    # value of a frame running backwards from the page's end.
    page = Window.partitionBy("slug", "snapshot_date")
    before = page.orderBy("line_number").rowsBetween(Window.unboundedPreceding, -1)
    after = page.orderBy(F.col("line_number").desc()).rowsBetween(Window.unboundedPreceding, -1)
    price_hit = t.rlike(_RETAIL_PRICE)
    count_hit = t.rlike(_REVIEW_COUNT)
    new_price_hit = t.rlike(_BRAND_PRICE)
    feats = tagged.select(
        "slug", "snapshot_date", "line_number", "t",
        is_retail.alias("_retail"),
        is_brand.alias("_brand"),
        F.last(F.when(price_hit, F.struct(ln.alias("ln"),
                                          F.regexp_extract(t, _RETAIL_PRICE, 1).alias("a"),
                                          F.regexp_extract(t, _RETAIL_PRICE, 2).alias("b"))), ignorenulls=True)
        .over(after).alias("_price"),
        F.last(F.when(count_hit, F.struct(ln.alias("ln"),
                                          F.regexp_extract(t, _REVIEW_COUNT, 1).alias("v"),
                                          F.regexp_extract(t, _REVIEW_COUNT, 2).alias("u"))), ignorenulls=True)
        .over(after).alias("_count"),
        F.last(F.when(new_price_hit, F.struct(ln.alias("ln"), F.regexp_extract(t, _BRAND_PRICE, 1).alias("y"))),
                ignorenulls=True).over(after).alias("_newprice"),
        F.min(F.when(is_retail | is_brand | is_heading, ln)).over(after).alias("_next_block"),
        F.last(F.when(t.startswith("## "), F.expr("substring(t, 4)")), ignorenulls=True).over(before).alias("category"),
    )
    retail, price, count, new_price = (F.col(c) for c in ("_retail", "_price", "_count", "_newprice"))
    in_card = F.col("_next_block").isNull() | (new_price["ln"] < F.col("_next_block"))
    cards = feats.where((retail & price.isNotNull()) | (F.col("_brand") & new_price.isNotNull() & in_card))
    multiplier = F.when(count["u"] == "K", F.lit(1000)).when(count["u"] == "M", F.lit(1000000)).otherwise(F.lit(1))
    review_count = F.round(count["v"].cast("decimal(30,6)") * multiplier, 0).cast("bigint")
    titled = cards.select(
        "slug", "snapshot_date", "category", "_retail",
        F.when(retail, F.regexp_extract(t, _RETAIL_START, 1)).otherwise(F.regexp_extract(t, _BRAND_START, 1)).alias("_title"),
        _money(F.when(retail, price["a"]).otherwise(new_price["y"])).alias("low_price"),
        _money(F.when(retail & (price["b"] != ""), price["b"])).alias("_high"),
        F.when(retail & (count["ln"] < price["ln"]), review_count).alias("review_count"),
    ).withColumn("_sep", F.when(retail, F.locate(" - ", F.col("_title"))).otherwise(0))
    split = F.col("_sep") > 0
    return titled.select(
        "slug", "snapshot_date", F.when(retail, "retailer").otherwise("brand").alias("layout"),
        F.when(split, F.expr("substring(_title, 1, _sep - 1)")).alias("brand"),
        F.trim(F.when(split, F.expr("substring(_title, _sep + 3)")).otherwise(F.col("_title"))).alias("product_name"),
        "low_price", F.coalesce("_high", "low_price").alias("high_price"), "review_count", "category",
    )


def price_ladder(listings: DataFrame) -> DataFrame:
    """Entry price, top price, products and sources per category, from each
    source's latest snapshot that has listings."""
    latest = F.max("snapshot_date").over(Window.partitionBy("slug"))
    current = listings.withColumn("_latest", latest).where((F.col("snapshot_date") == F.col("_latest")) & F.col("category").isNotNull())
    return current.groupBy("category").agg(
        F.min("low_price").alias("entry_price"),
        F.max("high_price").alias("top_price"),
        F.countDistinct("product_name").alias("product_count"),
        F.countDistinct("slug").alias("source_count"),
    )


def listing_price_history(listings: DataFrame) -> DataFrame:
    """Listing price changes per source and product across snapshots.

    The price of a name in a snapshot is its smallest low price; a row is kept
    on first appearance and whenever the price differs from the previous
    snapshot of that source that listed the name."""
    prices = listings.groupBy("slug", "product_name", "snapshot_date").agg(F.min("low_price").alias("low_price"))
    w = Window.partitionBy("slug", "product_name").orderBy("snapshot_date")
    with_prev = prices.select(
        "slug", "product_name", "snapshot_date", "low_price",
        F.lag("low_price").over(w).alias("previous_low_price"),
        F.lag("snapshot_date").over(w).alias("previous_date"),
    )
    changed = F.col("previous_date").isNull() | ~F.col("low_price").eqNullSafe(F.col("previous_low_price"))
    return with_prev.where(changed)


def _clean_lines(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("content"), "\r", "")
    return lines.select("slug", "snapshot_date", text.alias("line")) \
        .where(F.btrim(F.col("line"), F.lit(" ")) != F.lit(""))


def snapshot_line_changes(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines added, removed and kept since each source's previous snapshot.

    Each snapshot's distinct lines are tagged 1 for itself and 2 for the
    source's next snapshot; one aggregation by (source, snapshot, line) then
    tells added (1), removed (2) and kept (3) without a join of line sets."""
    order = Window.partitionBy("slug").orderBy("snapshot_date")
    dated = snapshots.select("slug", "snapshot_date").distinct().select(
        "slug", "snapshot_date",
        F.lag("snapshot_date").over(order).alias("previous_date"),
        F.lead("snapshot_date").over(order).alias("_next_date"),
    )
    clean = _clean_lines(lines).distinct().join(dated.select("slug", "snapshot_date", "_next_date"),
                                                ["slug", "snapshot_date"])
    now = clean.select("slug", "snapshot_date", "line", F.lit(1).alias("_tag"))
    carried = clean.where(F.col("_next_date").isNotNull()).select(
        "slug", F.col("_next_date").alias("snapshot_date"), "line", F.lit(2).alias("_tag"))
    state = now.unionByName(carried).groupBy("slug", "snapshot_date", "line").agg(F.sum("_tag").alias("_s"))
    counts = state.groupBy("slug", "snapshot_date").agg(
        F.count_if(F.col("_s") == 1).alias("added"),
        F.count_if(F.col("_s") == 2).alias("removed"),
        F.count_if(F.col("_s") == 3).alias("kept"),
    )
    return dated.where(F.col("previous_date").isNotNull()).join(counts, ["slug", "snapshot_date"], "left").select(
        "slug", "snapshot_date", "previous_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "kept")],
    )


def theme_line_hits(catalog: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per catalog line and theme it mentions (desire_category)."""
    ids = term_ids(unicode_lower(F.col("content_text")), rules.matching_spec(("theme",)))
    labels = [F.when(any_of(F.col("_ids"), rules.ids_of("theme", label)), F.lit(label)) for label, _ in rules.themes()]
    if not labels:
        return catalog.select(F.lit(None).cast("string").alias("desire_category")).where(F.lit(False))
    return catalog.select(ids.alias("_ids")).select(F.explode(F.array(*labels)).alias("desire_category")) \
        .where(F.col("desire_category").isNotNull())


def catalog_gaps(summary: DataFrame, catalog: DataFrame, rules: RuleSet, labels: DataFrame) -> DataFrame:
    """Each theme's focal demand against how many catalog lines mention it;
    a theme the catalog never mentions is a gap."""
    mentions = theme_line_hits(catalog, rules).groupBy("desire_category").agg(F.count(F.lit(1)).alias("catalog_mentions"))
    joined = labels.join(summary.select("desire_category", "desire_count"), "desire_category", "left") \
        .join(mentions, "desire_category", "left")
    out = joined.select(
        "desire_category",
        F.coalesce(F.col("desire_count"), F.lit(0)).cast("bigint").alias("desire_count"),
        F.coalesce(F.col("catalog_mentions"), F.lit(0)).cast("bigint").alias("catalog_mentions"),
    ).withColumn("is_gap", F.col("catalog_mentions") == 0)
    order = Window.orderBy(F.col("desire_count").desc(), F.col("desire_category").asc())
    return out.withColumn("demand_rank", F.row_number().over(order))


def line_index(catalog: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Inverted index from terms to the catalog lines that hold them (literally, in any case).

    One row per term and line, so a search reads only the lines of its own terms.  A line
    that was loaded twice stands there twice."""
    distinct = sorted({t.lower() for t in terms if t})
    found = term_ids(unicode_lower(F.col("content_text")), [(i, t, False) for i, t in enumerate(distinct)])
    numbered = catalog.select("source_name", "source_url", "line_number", "content_text", found.alias("_ids")).where(F.size("_ids") > 0)
    names = F.array(*map(F.lit, distinct)) if distinct else F.array().cast("array<string>")
    rows = numbered.withColumn("line_id", F.monotonically_increasing_id()).withColumn("_id", F.explode("_ids"))
    return rows.select(F.get(names, F.col("_id")).alias("term"), "line_id", "source_name", "source_url", "line_number", "content_text")


def search_index(index: DataFrame, terms: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` catalog lines of a ``line_index`` that match most of ``terms`` (distinct, all of
    them indexed), ties by source, line number and text, with source and line for citing.
    A global top-k: each partition keeps its best ``k`` before one merge."""
    line = ["source_name", "source_url", "line_number", "content_text"]
    wanted = index.where(F.col("term").isin(sorted({t.lower() for t in terms if t})))
    scored = wanted.groupBy("line_id").agg(F.any_value(F.struct(*line)).alias("_line"), F.count(F.lit(1)).cast("int").alias("score"))
    order = [F.col("score").desc(), F.col("source_name").asc(), F.col("line_number").asc(), F.col("content_text").asc()]
    top = scored.select("_line.*", "score").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *line, "score")


def snapshot_price_index(listings: DataFrame) -> DataFrame:
    """Weekly median listing price per category over all sources.

    A product of a source counts once a week, at its lowest price."""
    week = F.trunc("snapshot_date", "week").alias("week_start")
    prices = listings.where(F.col("category").isNotNull()).groupBy("category", week, "slug", "product_name").agg(F.min("low_price").alias("_price"))
    return prices.groupBy("category", "week_start").agg(
        F.median("_price").alias("median_price"), F.count(F.lit(1)).alias("listing_count"), F.countDistinct("slug").alias("source_count"))
