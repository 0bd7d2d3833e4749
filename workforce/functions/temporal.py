"""Effective-dated interval helpers.

An interval row is valid from ``from_date`` to ``to_date``, both days
included. A null end is never active. Where several rows of one key are valid
on a day, the latest start wins, then the latest end, then the greatest value;
this makes every as-of lookup deterministic even on a handover day, when the
old row ends on the day the new one starts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_date(value: str | _dt.date) -> _dt.date:
    """Parse ``yyyy-MM-dd`` text, or pass a date through."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def years_before(day: _dt.date, years: int) -> _dt.date:
    """The same calendar day ``years`` earlier; 29 February maps to 28 February."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def date_lit(value: str | _dt.date) -> Column:
    """A DATE literal; built from ISO text so that any year converts, and folded to a constant."""
    return F.lit(as_date(value).isoformat()).cast("date")


def is_active(day: Column, from_col: str = "from_date", to_col: str = "to_date") -> Column:
    """True when ``from <= day <= to``; null (never active) when an end is null."""
    return (F.col(from_col) <= day) & (F.col(to_col) >= day)


def active_on(df: DataFrame, as_of: str | _dt.date, from_col: str = "from_date",
              to_col: str = "to_date") -> DataFrame:
    """Rows of an interval table valid on ``as_of``, both ends included.

    The bounds are plain comparisons against a literal, so they reach the
    Parquet scan as pushed filters.
    """
    return df.where(is_active(date_lit(as_of), from_col, to_col))


def latest_first(value_col: str, from_col: str = "from_date", to_col: str = "to_date") -> list[Column]:
    """Ordering that puts the winning row of a key first."""
    return [F.col(from_col).desc(), F.col(to_col).desc(), F.col(value_col).desc()]


def pick_latest(df: DataFrame, keys: list[str], value_col: str, from_col: str = "from_date",
                to_col: str = "to_date") -> DataFrame:
    """One row per key: latest ``from``, then latest ``to``, then greatest value.

    Written as ``row_number() == 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each task keeps one row per key
    before anything crosses the network, and a key with millions of candidate
    rows sends only one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*latest_first(value_col, from_col, to_col))
    return (df.withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1).drop("_pick"))


def year_ends(first_year: int, last_year: int) -> list[_dt.date]:
    return [_dt.date(y, 12, 31) for y in range(first_year, last_year + 1)]


def month_ends(first_year: int, last_year: int) -> list[_dt.date]:
    out = []
    for y in range(first_year, last_year + 1):
        for m in range(1, 13):
            nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
            out.append(nxt - _dt.timedelta(days=1))
    return out


def year_ends_within(from_col: Column, to_col: Column, first_year: int, last_year: int) -> Column:
    """Array of the 31 Decembers of ``first_year..last_year`` inside ``[from, to]``.

    At most ``last_year - first_year + 1`` entries per row, so exploding it
    multiplies a table by a bounded factor.
    """
    lo = F.greatest(F.year(from_col), F.lit(first_year))
    is_dec31 = (F.month(to_col) == 12) & (F.dayofmonth(to_col) == 31)
    hi = F.least(F.year(to_col) - F.when(is_dec31, 0).otherwise(1), F.lit(last_year))
    # least/greatest skip nulls, so a null end must be excluded explicitly.
    ok = from_col.isNotNull() & to_col.isNotNull() & (lo <= hi)
    years = F.when(ok, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return F.transform(years, lambda y: F.make_date(y, F.lit(12), F.lit(31)))


def month_ends_within(from_col: Column, to_col: Column, first: _dt.date, last: _dt.date) -> Column:
    """Array of month-end days inside ``[from, to]`` and inside ``[first, last]``."""
    # The first month end on or after ``from`` is last_day(from).
    lo = F.greatest(F.last_day(from_col), F.lit(first))
    hi_day = F.least(to_col, F.lit(last))
    # The last month end on or before ``hi_day``.
    hi = F.when(F.last_day(hi_day) == hi_day, hi_day).otherwise(F.date_sub(F.trunc(hi_day, "month"), 1))
    n = F.months_between(hi, lo).cast("int")
    ok = from_col.isNotNull() & to_col.isNotNull() & (lo <= hi)
    idx = F.when(ok, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.last_day(F.add_months(lo, i)))
