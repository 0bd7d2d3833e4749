"""Data checks, timelines, oversight graph and models against DuckDB or brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from hr_tables import  duck
from workforce import jobs
from workforce.operators import graph as grp
from workforce.operators import quality as qlt
from workforce.operators.quality import normal_name

AS_OF = "2024-12-31"


def _brute_gaps(con, until=dt.date(2026, 12, 31)):
    """Day-by-day sets of employed and covered days per person."""
    emp = defaultdict(set)
    for e, f, t in con.execute("SELECT e.emp_no, e.from_date, e.to_date FROM dept_emp e JOIN departments d "
                               "ON e.dept_no = d.dept_no WHERE e.to_date IS NOT NULL").fetchall():
        day = f
        while day <= min(t, until):
            emp[e].add(day)
            day += dt.timedelta(days=1)
    cov = defaultdict(list)
    for e, f, t in con.execute("SELECT emp_no, from_date, to_date FROM salaries WHERE salary IS NOT NULL").fetchall():
        cov[e].append((f, t))
    out = []
    for e, ivs in cov.items():
        days = sorted(d for d in emp.get(e, ()) if not any(f <= d <= t for f, t in ivs))
        run = []
        for d in days + [None]:
            if run and (d is None or d != run[-1] + dt.timedelta(days=1)):
                out.append((e, run[0], run[-1], len(run)))
                run = []
            if d is not None:
                run.append(d)
    return sorted(out)


def test_salary_coverage_gaps_brute_force(spark, sf0001):
    got = sorted(tuple(r) for r in jobs.salary_coverage_gaps(spark, sf0001).collect())
    assert got == _brute_gaps(duck(sf0001))


def test_snapshot_diff_matches_two_snapshots(spark, sf001):
    a = {r.emp_no: r for r in jobs.employee_snapshot(spark, sf001, "2023-12-31").collect()}
    b = {r.emp_no: r for r in jobs.employee_snapshot(spark, sf001, AS_OF).collect()}
    want = set()
    for e in a.keys() | b.keys():
        if e not in a:
            want.add((e, "joined", None, None))
        elif e not in b:
            want.add((e, "left", None, None))
        else:
            for name, col in (("moved", "dept_no"), ("retitled", "title"), ("pay_changed", "salary")):
                if a[e][col] != b[e][col]:
                    want.add((e, name, str(a[e][col]), str(b[e][col])))
    got = {tuple(r) for r in jobs.snapshot_diff(spark, sf001).collect()}
    assert got == want


def test_oversight_closure_brute_force(spark, sf001):
    snap = jobs.employee_snapshot(spark, sf001, AS_OF).collect()
    edges = defaultdict(set)
    for r in snap:
        if r.managed_dept_no is not None:
            edges[r.managed_dept_no].add(r.dept_no)
    want = set()
    for x in edges:
        seen, stack = set(), list(edges[x])
        while stack:
            y = stack.pop()
            if y not in seen:
                seen.add(y)
                stack.extend(edges.get(y, ()))
        want.add((x, len(seen), x in seen))
    got = {tuple(r) for r in jobs.dept_oversight_closure(spark, sf001).collect()}
    assert got == want


def test_closure_on_made_up_chain(spark):
    # A made-up chain with a cycle: a -> b -> c -> a, and d -> a.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "src string, dst string")
    got = {tuple(r) for r in grp.transitive_closure(edges).collect()}
    nodes = "abc"
    want = {(x, y) for x in nodes for y in nodes} | {("d", y) for y in nodes}
    assert got == want


def test_person_duplicates_brute_force(spark, odd):
    con = duck(odd)
    rows = con.execute("SELECT DISTINCT emp_no, first_name, last_name, birth_date FROM employees "
                       "WHERE birth_date IS NOT NULL").fetchall()
    keys = defaultdict(set)
    for e, f, last, b in rows:
        keys[(normal_name(f), normal_name(last), b)].add(e)
    want = {(a, b) for ids in keys.values() for a in ids for b in ids if a < b}
    got = {tuple(r) for r in jobs.person_duplicates(spark, odd).collect()}
    assert got == want


def test_normal_name():
    # Made-up names: decomposed accent, odd spacing and case.
    assert normal_name("  José   DE la  Cruz ") == normal_name("josé de la cruz")
    assert normal_name("STRASSE") == normal_name("straße")


def test_overlap_pairs_small(spark):
    # Made-up intervals: shared boundary day is not an overlap, a one-day row overlaps nothing.
    rows = [("x", "2020-01-01", "2020-01-10"), ("x", "2020-01-10", "2020-01-20"),
            ("x", "2020-01-05", "2020-01-06"), ("x", "2020-01-05", "2020-01-05"),
            ("x", "2020-01-05", "2020-01-15"), ("y", "2020-01-01", "2020-01-02")]
    df = spark.createDataFrame(rows, "emp_no string, a string, b string").selectExpr(
        "emp_no", "to_date(a) AS from_date", "to_date(b) AS to_date")
    got = {tuple(r) for r in qlt.overlap_pairs(df).collect()}
    ivs = [(dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for _, a, b in rows[:5]]
    n = sum(1 for i in range(5) for j in range(i + 1, 5)
            if max(ivs[i][0], ivs[j][0]) < min(ivs[i][1], ivs[j][1]))
    assert got == {("x", n)}


def test_pay_equity_regression_matches_numpy(spark, sf001):
    import numpy as np
    snap = jobs.employee_snapshot(spark, sf001, AS_OF).where("gender IN ('M','F') AND salary > 0").collect()
    titles = sorted({r.title for r in snap})
    depts = sorted({r.dept_no for r in snap})
    x, y = [], []
    for r in snap:
        row = [1.0, 1.0 if r.gender == "F" else 0.0, (r.as_of - r.hire_date).days / 365.25]
        row += [1.0 if r.title == t else 0.0 for t in titles[1:]]
        row += [1.0 if r.dept_no == d else 0.0 for d in depts[1:]]
        x.append(row)
        y.append(np.log(r.salary))
    beta = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0]
    got = jobs.pay_equity_regression(spark, sf001).first()
    assert got.people == len(snap)
    assert abs(got.female_coef - beta[1]) < 1e-6


def test_attrition_model_held_out(spark, sf001):
    from workforce.operators.models import evaluate_attrition
    from workforce.sources.tables import read_tables
    row = evaluate_attrition(read_tables(spark, sf001), AS_OF).first()
    assert row.rows > 0 and row.auc > 0.6
    preds = jobs.attrition_model(spark, sf001)
    assert preds.count() == jobs.employee_snapshot(spark, sf001, AS_OF).count()
    assert 0 < preds.where("predicted_leave = 1").count() < preds.count() / 2


def test_approx_distinct_estimate_within_five_percent(spark, sf001):
    from workforce.sources.tables import read_tables
    t = read_tables(spark, sf001)
    est = {r.dept_no: r.people for r in grp.approx_distinct_by_dept(t.departments, t.dept_emp, log_entries=10).collect()}
    exact = {r[0]: r[2] for r in duck(sf001).execute(grp.APPROX_DISTINCT_EXACT_SQL).fetchall()}
    assert est.keys() == exact.keys()
    for dept, n in exact.items():
        assert abs(est[dept] - n) <= 0.05 * n


def test_person_duplicates_made_up(spark):
    # Made-up people: the same person keyed twice with decomposed accents and odd spacing.
    rows = [("1", "1980-01-01", "José", "García"), ("2", "1980-01-01", "  JOSÉ ", "garcía"),
            ("3", "1980-01-01", "Jose", "Garcia"), ("4", None, "José", "García"), ("1", "1980-01-01", "José", "García")]
    emp = spark.createDataFrame(rows, "emp_no string, b string, first_name string, last_name string").selectExpr(
        "emp_no", "cast(b as date) AS birth_date", "first_name", "last_name", "'M' AS gender",
        "cast('2000-01-01' as date) AS hire_date")
    assert {tuple(r) for r in qlt.person_duplicates(emp).collect()} == {("1", "2")}


def test_longer_tables_are_shared_out_to_more_tasks(spark, monkeypatch):
    from workforce.functions import partitioning
    from workforce.operators.quality import salary_coverage_gaps
    from workforce.sources.tables import HrTables
    day = dt.date
    people = [str(i) for i in range(300)]
    interval = "from_date date, to_date date"
    made = HrTables(
        employees=None, dept_manager=None, titles=None,
        departments=spark.createDataFrame([("d1", "Finance")], "dept_no string, dept_name string"),
        dept_emp=spark.createDataFrame([(p, "d1", day(2020, 1, 1), day(2020, 12, 31)) for p in people],
                                       f"emp_no string, dept_no string, {interval}"),
        salaries=spark.createDataFrame([(p, 1, day(2020, 1, 1), day(2020, 6, 30)) for p in people],
                                       f"emp_no string, salary long, {interval}"))
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    gaps = salary_coverage_gaps(made)
    assert gaps.rdd.getNumPartitions() == 60
    assert sorted(map(tuple, gaps.collect())) == sorted((p, day(2020, 7, 1), day(2020, 12, 31), 184) for p in people)


def test_headcount_flow_counts_changes_alone(spark, capsys):
    from workforce.operators.trends import headcount_flow_by_month
    day = dt.date
    runs = spark.createDataFrame([("1", "a", day(2020, 1, 10), day(2020, 3, 30)), ("1", "b", day(2020, 3, 31), day(2020, 5, 31)),
                                  ("2", "a", day(2019, 1, 1), day(9999, 1, 1)), ("3", "b", day(2020, 4, 2), day(2020, 4, 29))],
                                 "emp_no string, dept_no string, valid_from date, valid_to date")
    flow = headcount_flow_by_month(runs, day(2020, 1, 31), day(2020, 6, 30))
    flow.explain()
    assert "Join" not in capsys.readouterr().out  # people are not looked up again for every month
    found = sorted((r.dept_no, r.as_of.month, r.opening, r.joined, r.moved_in, r.left, r.moved_out, r.closing) for r in flow.collect())
    assert found == [("a", 1, 1, 1, 0, 0, 0, 2), ("a", 2, 2, 0, 0, 0, 0, 2), ("a", 3, 2, 0, 0, 0, 1, 1), ("a", 4, 1, 0, 0, 0, 0, 1),
                     ("a", 5, 1, 0, 0, 0, 0, 1), ("a", 6, 1, 0, 0, 0, 0, 1), ("b", 3, 0, 0, 1, 0, 0, 1), ("b", 4, 1, 0, 0, 0, 0, 1),
                     ("b", 5, 1, 0, 0, 0, 0, 1), ("b", 6, 1, 0, 0, 1, 0, 0)]
