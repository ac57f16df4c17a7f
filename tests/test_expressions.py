from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscope.functions.expressions import round_ratio


def _half_away(num: int, den: int) -> float:
    q = Fraction(abs(num), abs(den)) * 100
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if (num < 0) != (den < 0) else 1
    return sign * whole / 100


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)),
                min_size=1, max_size=200))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for row in got:
        if row.d == 0:
            assert row.r is None
        else:
            assert row.r == _half_away(row.n, row.d)


def test_round_ratio_ties(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (58, 400), (0, 5)], "n long, d long")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [0.15, 0.33, 0.67, 0.15, 0.0]
