"""Exact half-up rounding against rational arithmetic."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from whitespark.functions.rounding import round_ratio


def _expected(n, d, p):
    if d == 0:
        return None
    q = Fraction(abs(n), abs(d)) * 10 ** p
    whole = int(q + Fraction(1, 2))
    sign = -1 if (n < 0) != (d < 0) and n != 0 else 1
    return sign * whole / 10 ** p


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=40),
       st.sampled_from([1, 2, 4]))
def test_round_ratio_matches_fractions(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), places)).collect()]
    assert got == [_expected(n, d, places) for n, d in pairs]


def test_half_up_on_exact_value(spark):
    df = spark.createDataFrame([(201, 200), (1005, 1000), (1, 3), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, 1.01, 0.33, 0.67]
