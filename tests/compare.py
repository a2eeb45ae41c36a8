"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("review_feed", "rule_terms", "brand_divisions", "theme_concepts", "catalog_lines", "snapshot_files",
          "page_fetches", "reviewer_profiles")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_cols, spark_rows, ref_cols, ref_rows, show: int = 3) -> str | None:
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {spark_cols} vs {ref_cols}"
    a, b = as_bag(spark_rows), as_bag(ref_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"rows differ: spark {sum(a.values())} ref {sum(b.values())}; only spark {only_a}; only ref {only_b}"
