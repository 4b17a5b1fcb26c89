"""Half-even division in whole units equals exact rational rounding."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.exprs import div_half_even


def exact(n: int, d: int):
    if d == 0:
        return None
    x = Fraction(n, d)
    q = x.numerator // x.denominator
    rest = x - q
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and q % 2 == 1):
        q += 1
    return q


LONG = st.integers(min_value=-(10**17), max_value=10**17)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(LONG, st.integers(min_value=-1000, max_value=1000)), min_size=1, max_size=200))
def test_div_half_even_matches_fractions(spark, pairs):
    pairs = pairs + [(25, 10), (35, 10), (-25, 10), (5, 0), (9007199254740993 * 100 + 50, 100)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(div_half_even(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [exact(n, d) for n, d in pairs]
