"""Comparators, the publishable pay table and headcount forecasts against statements or brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hr_tables import assert_same, data_dir, duck
from pyspark.sql import functions as F

from workforce import jobs
from workforce.operators import equal_pay, forecast
from workforce.operators.snapshot import EMPLOYEE_SNAPSHOT_SQL
from workforce.sources.tables import read_tables

DAY = "2024-12-31"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparators(spark, scale):
    assert_same(jobs.pay_comparators(spark, data_dir(scale)), duck(data_dir(scale)),
                equal_pay.PAY_COMPARATORS_SQL.format(as_of=DAY))


def _withheld(people: dict[tuple, int]) -> set[tuple]:
    """Entries of a table (department, title) that stay unpublished, worked out line by line."""
    def order(entry):
        return people[entry], entry[0] is None, entry[0] or "", entry[1] is None, entry[1] or ""

    hidden = {e for e, n in people.items() if n < 5}
    while True:
        lines = defaultdict(list)
        for e in people:
            lines[0, e[0]].append(e)
            lines[1, e[1]].append(e)
        more = {min((e for e in line if e not in hidden), key=order) for line in lines.values()
                if sum(e in hidden for e in line) == 1}
        if not more:
            return hidden
        hidden |= more


def _check_table(found, rows):
    """``rows`` are (dept_no, title, salary) of people."""
    pay = defaultdict(list)
    for dept, title, salary in rows:
        for entry in ((dept, title), (dept, None), (None, title), (None, None)):
            pay[entry].append(salary)
    hidden = _withheld({e: len(s) for e, s in pay.items()})
    assert len(found) == len(pay)
    assert {(r.dept_no, r.title): (r.withheld, r.people, r.mean_salary and round(r.mean_salary, 6)) for r in found} == {
        e: (True, None, None) if e in hidden else (False, len(s), round(sum(s) / len(s), 6)) for e, s in pay.items()}
    return hidden


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publishable_table(spark, scale):
    rows = duck(data_dir(scale)).execute(
        EMPLOYEE_SNAPSHOT_SQL.format(as_of=DAY) + "SELECT dept_no, lower(trim(title)), salary FROM snapshot").fetchall()
    assert _check_table(jobs.publishable_pay_table(spark, data_dir(scale)).collect(), rows)


def test_publishable_table_small_cases(spark):
    kind = "dept_no string, title string, salary long"
    sizes = {("a", "x"): 3, ("a", "y"): 9, ("a", "z"): 9, ("b", "x"): 8, ("b", "y"): 8, ("b", "z"): 30, ("c", "z"): 6}
    rows = [(d, t, 100 + i) for (d, t), n in sizes.items() for i in range(n)]
    found = equal_pay.publishable_pay_table(spark.createDataFrame(rows, kind)).collect()
    assert len(_check_table(found, rows)) >= 4
    assert equal_pay.publishable_pay_table(spark.createDataFrame([], kind)).where("not withheld").isEmpty()


def test_forecast(spark, sf001):
    found = jobs.headcount_forecast(spark, sf001).collect()
    con = duck(sf001)
    want = dict(((m, d), n) for m, d, n in con.execute("""
        WITH m AS (SELECT last_day(make_date(2026, i, 1)) AS day FROM range(1, 13) t(i)),
        home AS (SELECT day, emp_no, dept_no FROM m JOIN dept_emp ON from_date <= day AND to_date >= day JOIN departments USING (dept_no)
                 QUALIFY row_number() OVER (PARTITION BY day, emp_no ORDER BY from_date DESC, to_date DESC, dept_no DESC) = 1)
        SELECT day, dept_no, count(*) FROM home JOIN (SELECT DISTINCT emp_no, hire_date FROM employees) USING (emp_no)
        WHERE hire_date <= day GROUP BY ALL""").fetchall())
    assert len(found) == 12 * 28 and all(r.actual == want.get((r.month_end, r.dept_no), 0) and r.forecast >= 0 for r in found)
    assert abs(sum(r.forecast for r in found) / sum(want.values()) - 1) < 0.02


def test_forecast_sees_nothing_after_the_cutoff(spark, odd):
    t = read_tables(spark, odd)
    cut = F.lit(dt.date(2025, 12, 31))
    later = F.when(F.col("to_date") > cut, F.date_add(cut, 5)).otherwise(F.col("to_date"))
    other = t.replace(employees=t.employees.where(F.col("hire_date") <= cut),
                      dept_emp=t.dept_emp.where(F.col("from_date") <= cut).withColumn("to_date", later))
    a, b = ({(r.month_end, r.dept_no): r.forecast for r in forecast.headcount_forecast(x.employees, x.departments, x.dept_emp).collect()}
            for x in (t, other))
    assert a == b and any(a.values())
    assert all(v == 0 for (_, dept), v in a.items() if dept == "d028")  # never has members
