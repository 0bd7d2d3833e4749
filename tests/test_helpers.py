"""Pure helpers: partition sizing and whole-year date shifts."""

from __future__ import annotations

import datetime as dt

from workforce.functions.temporal import month_ends, year_ends, years_before
from workforce.session import PARTITION_BYTES, sized_conf


def test_sized_conf_scales_with_input():
    small = sized_conf(10 * 1024 * 1024)
    big = sized_conf(100 * 2 ** 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // PARTITION_BYTES
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == big["spark.sql.shuffle.partitions"]


def test_years_before_handles_leap_day():
    assert years_before(dt.date(2024, 2, 29), 1) == dt.date(2023, 2, 28)
    assert years_before(dt.date(2024, 2, 29), 4) == dt.date(2020, 2, 29)
    assert years_before(dt.date(2024, 12, 31), 3) == dt.date(2021, 12, 31)


def test_schedules():
    assert year_ends(1990, 1992) == [dt.date(1990, 12, 31), dt.date(1991, 12, 31), dt.date(1992, 12, 31)]
    ends = month_ends(2020, 2020)
    assert len(ends) == 12 and ends[1] == dt.date(2020, 2, 29) and ends[-1] == dt.date(2020, 12, 31)
