"""Every job that has reference SQL returns exactly the rows the SQL returns."""

import pytest

from tests.compare import diff, duckdb_rows
from whitespark.plans import catalog, reviews
from whitespark.plans.reference_sql import reference_queries

QUERIES = reference_queries()


def _job(name):
    return getattr(reviews, name, None) or getattr(catalog, name)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    df = _job(name)(spark, sf001)
    cols, rows = duckdb_rows(QUERIES[name], sf001)
    assert diff(df.columns, df.collect(), cols, rows) is None
