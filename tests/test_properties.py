"""Property tests: exact arithmetic and list parsing against plain Python on generated cases.

Each test draws a whole batch of cases and evaluates it in one DataFrame, so a run costs a few
Spark jobs however many cases are drawn.
"""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bizlytics.functions.numbers import int_div, percent_rounded, percent_truncated, ratio_rounded
from bizlytics.functions.text import id_list

SETTINGS = settings(max_examples=15, deadline=None)
ints = st.integers(min_value=-10**9, max_value=10**9)


def _half_away(a: int, b: int, scale: int) -> float:
    q = (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return float(q)


@SETTINGS
@given(st.lists(st.tuples(ints, ints), min_size=1, max_size=40))
def test_exact_division_and_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = df.select("a", "b", int_div("a", "b").alias("q"), ratio_rounded("a", "b", 2).alias("r"),
                    percent_rounded("a", "b", 1).alias("p"), percent_truncated("a", "b").alias("t")).collect()
    for row in got:
        a, b = row["a"], row["b"]
        if b == 0:
            assert row["q"] is None and row["r"] is None and row["p"] is None and row["t"] is None
            continue
        assert row["q"] == int(Decimal(a) / Decimal(b))                  # truncates toward zero
        assert row["r"] == _half_away(a, b, 2)
        assert row["p"] == _half_away(100 * a, b, 1)
        assert row["t"] == int(Decimal(100 * a) / Decimal(b))


token = st.one_of(st.integers(min_value=0, max_value=99).map(str), st.sampled_from(["", " ", "x", "4a", "null", "1.5"]))
spacing = st.sampled_from([",", ", ", " , ", " ,"])


def _parse(text):
    if text is None:
        return []
    out = []
    for t in text.split(","):
        t = t.strip()
        if t and (t.isdigit() or (t[0] in "+-" and t[1:].isdigit())):
            out.append(int(t))
    return out


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.builds(lambda toks, sep: sep.join(toks), st.lists(token, max_size=6), spacing),
                          st.sampled_from(["", "null"])), min_size=1, max_size=40))
def test_id_lists_parse_like_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(id_list(F.col("v"))).collect()]
    assert got == [_parse(t) for t in texts]
