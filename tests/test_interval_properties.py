"""Interval primitives against brute-force day enumeration on random made-up intervals."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from workforce.functions.temporal import month_ends, month_ends_within, year_ends, year_ends_within
from workforce.operators import quality as qlt

BASE = dt.date(1995, 1, 1)
day_offsets = st.integers(min_value=0, max_value=3000)


def _day(n: int) -> dt.date:
    return BASE + dt.timedelta(days=n)


intervals = st.lists(st.tuples(day_offsets, st.integers(min_value=-5, max_value=800)), min_size=1, max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(intervals)
def test_schedule_dates_within_interval(spark, ivs):
    rows = [(_day(a), _day(a + b)) for a, b in ivs]
    df = spark.createDataFrame(rows, "f date, t date")
    from pyspark.sql import functions as F
    got = df.select(year_ends_within(F.col("f"), F.col("t"), 1995, 2010).alias("y"),
                    month_ends_within(F.col("f"), F.col("t"), dt.date(1996, 1, 31), dt.date(2001, 12, 31)).alias("m")
                    ).collect()
    ye, me = year_ends(1995, 2010), [d for d in month_ends(1996, 2001)]
    for (f, t), r in zip(rows, got):
        assert r.y == [d for d in ye if f <= d <= t]
        assert r.m == [d for d in me if f <= d <= t]


@SETTINGS
@given(intervals)
def test_overlap_pairs_brute_force(spark, ivs):
    rows = [("p", _day(a), _day(a + b)) for a, b in ivs]
    df = spark.createDataFrame(rows, "emp_no string, from_date date, to_date date")
    got = {r.emp_no: r.pairs for r in qlt.overlap_pairs(df).collect()}
    n = sum(1 for i in range(len(rows)) for j in range(i + 1, len(rows))
            if max(rows[i][1], rows[j][1]) < min(rows[i][2], rows[j][2]))
    assert got == ({"p": n} if n else {})


values = st.lists(st.tuples(day_offsets, st.integers(min_value=0, max_value=400), st.integers(1, 5)),
                  min_size=1, max_size=10)
