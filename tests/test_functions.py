import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxilens.functions import half_up_quotient, hour_label, month_key, month_number, rounded_mean, weekday

cents = st.integers(min_value=-10**12, max_value=10**12)
counts = st.integers(min_value=1, max_value=10**9)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=40))
def test_half_up_quotient_matches_decimal(spark, cases):
    rows = [(Decimal(c).scaleb(-2), n) for c, n in cases]
    # Exact ties: a sum that is an odd number of half cents per row.
    rows += [(Decimal(2 * n * 7 + n).scaleb(-2) / 2, n) for _, n in cases[:5]]
    df = spark.createDataFrame(rows, "s decimal(38,4), n bigint")
    got = [r[0] for r in df.select(half_up_quotient(F.col("s"), F.col("n"))).collect()]
    want = [(s / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for s, n in rows]
    assert got == want


def test_rounded_mean_of_a_tie_rounds_up(spark):
    df = spark.createDataFrame([(Decimal("10.00"),), (Decimal("10.01"),), (None,)], "x decimal(18,2)")
    assert df.agg(rounded_mean("x")).first()[0] == Decimal("10.01")
    neg = spark.createDataFrame([(Decimal("-10.00"),), (Decimal("-10.01"),)], "x decimal(18,2)")
    assert neg.agg(rounded_mean("x")).first()[0] == Decimal("-10.01")
    empty = spark.createDataFrame([(None,)], "x decimal(18,2)")
    assert empty.agg(rounded_mean("x")).first()[0] is None


def test_labels_for_every_hour_and_weekday(spark):
    base = dt.datetime(2019, 3, 4)
    rows = [(base + dt.timedelta(days=d, hours=h),) for d in range(7) for h in range(24)] + [(None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select("t", hour_label("t").alias("h"), weekday("t").alias("w"), month_number("t").alias("m"),
                    month_key("t").alias("k")).collect()
    for r in got:
        t = r["t"]
        if t is None:
            assert (r["h"], r["w"], r["m"], r["k"]) == (None, None, None, None)
            continue
        assert r["h"] == t.strftime("%I %p")
        assert r["w"] == t.weekday()
        assert r["m"] == "03" and r["k"] == "2019 Mar"


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(-10**6, 10**6)), min_size=1, max_size=60),
    st.sampled_from([2, 3]),
    st.booleans(),
)
def test_rounded_mean_paths_match_decimal(spark, values, scale, huge):
    from collections import defaultdict
    big = Decimal(10) ** 15 if huge else Decimal(0)
    rows = [(g, Decimal(v).scaleb(-scale) + big) for g, v in values]
    df = spark.createDataFrame(rows, f"g int, x decimal(36,{scale})")
    got = dict(df.groupBy("g").agg(rounded_mean("x").alias("m")).collect())
    groups = defaultdict(list)
    for g, x in rows:
        groups[g].append(x)
    want = {g: (sum(xs) / len(xs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for g, xs in groups.items()}
    assert got == want
