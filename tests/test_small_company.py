"""A six-person company with answers worked out by hand, plus the report's exact wording.

All names and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from workforce.operators import history as hst
from workforce.operators import metrics as met
from workforce.operators import snapshot as snp
from workforce.plans import report as rpt
from workforce.sources.tables import HrTables

D = dt.date.fromisoformat

PEOPLE = [
    # emp_no, first_name, gender, birth, hire, dept, dept_from, last_day, title, salary, manages
    ("71", "Odile", "F", "1960-04-11", "1990-05-07", "d010", "1990-05-07", "2016-08-31", "Director", 91000,
     ("d020", "1992-01-01", "2011-12-31")),
    ("72", "Pavel", "M", "1958-11-30", "1991-03-04", "d010", "1991-03-04", "2016-08-31", "Director", 84000,
     ("d020", "1995-06-01", "2009-05-31")),
    ("73", "Imre", "M", "1975-07-19", "1997-02-03", "d020", "1997-02-03", "2014-10-10", "Clerk", 31000, None),
    ("74", "Saga", "F", "1981-01-25", "2001-09-10", "d020", "2001-09-10", "2017-01-31", "Analyst", 52000, None),
    ("75", "Tove", "F", "1979-12-05", "1999-04-12", "d020", "1999-04-12", "2016-08-31", "Analyst", 47000, None),
    ("76", "Marek", "M", "1963-02-14", "1992-10-01", "d010", "1992-10-01", "2016-08-31", "Planner", 66000,
     ("d010", "2000-01-01", "2012-06-30")),
]


@pytest.fixture(scope="module")
def company(spark):
    emp = spark.createDataFrame(
        [(p[0], D(p[3]), p[1], "Lind", p[2], D(p[4])) for p in PEOPLE],
        "emp_no string, birth_date date, first_name string, last_name string, gender string, hire_date date")
    deps = spark.createDataFrame([("d010", "Harbour"), ("d020", "Workshop")], "dept_no string, dept_name string")
    de = spark.createDataFrame([(p[0], p[5], D(p[6]), D(p[7])) for p in PEOPLE],
                               "emp_no string, dept_no string, from_date date, to_date date")
    dm = spark.createDataFrame([(p[0], p[10][0], D(p[10][1]), D(p[10][2])) for p in PEOPLE if p[10]],
                               "emp_no string, dept_no string, from_date date, to_date date")
    ti = spark.createDataFrame([(p[0], p[8], D(p[4]), D(p[7])) for p in PEOPLE],
                               "emp_no string, title string, from_date date, to_date date")
    sa = spark.createDataFrame([(p[0], p[9], D(p[4]), D(p[7])) for p in PEOPLE],
                               "emp_no string, salary long, from_date date, to_date date")
    return HrTables(employees=emp, departments=deps, dept_emp=de, dept_manager=dm, titles=ti, salaries=sa)


def _metrics(t, day):
    snap = snp.employee_snapshot(t, day)
    return {(r.dept_no, r.gender): (r.headcount, r.avg_salary, r.max_salary)
            for r in met.dept_gender_metrics(snap).collect()}


def test_metrics_on_a_day(company):
    assert _metrics(company, "2006-06-06") == {
        ("d010", "M"): (2, 75000, 84000), ("d010", "F"): (1, 91000, 91000),
        ("d020", "M"): (1, 31000, 31000), ("d020", "F"): (2, 49500, 52000)}


def test_managers_on_a_day(company):
    snap = snp.employee_snapshot(company, "2006-06-06")
    got = {r.managed_dept_no: [m.emp_no for m in r.managers] for r in met.managers_by_dept(snap).collect()}
    assert got == {"d010": ["76"], "d020": ["71", "72"]}
    assert met.managers_by_dept(snp.employee_snapshot(company, "0001-01-01")).count() == 0


@pytest.mark.parametrize("day,expected", [
    ("1989-12-31", {}), ("1990-05-06", {}), ("1990-05-07", {("d010", "F"): 1}),
    ("2017-01-31", {("d020", "F"): 1}), ("2017-02-01", {})])
def test_headcount_edges(company, day, expected):
    assert {k: v[0] for k, v in _metrics(company, day).items()} == expected


@pytest.mark.parametrize("day,employed", [("1997-02-02", False), ("1997-02-03", True), ("2014-10-10", True),
                                          ("2014-10-11", False)])
def test_interval_ends_are_inclusive(company, day, employed):
    ids = {r.emp_no for r in snp.employed_as_of(company.employees, company.departments, company.dept_emp,
                                                day).collect()}
    assert ("73" in ids) == employed


def test_full_report_text(company):
    snap = snp.employee_snapshot(company, "2006-06-06")
    lines = [r.line for r in rpt.report_lines(snap, "2006-06-06").orderBy("section", "line_no").collect()]
    pad = lambda name: name.ljust(25)
    assert lines == [
        "", "Report as of: '06/06/2006'", "=" * 26, "--- Number employed: 6 (3 - M, 3 - F)", "",
        pad("Department") + "Manager(s):", "=" * 36,
        pad("Harbour") + "Lind, Marek(M)", pad("Workshop") + "Lind, Odile(F); Lind, Pavel(M)", "",
        "  ", pad("Department") + "# Employed:", "=" * 36,
        pad("Harbour") + "3 (2 - M, 1 - F)", pad("Workshop") + "3 (1 - M, 2 - F)", "",
        "  ", pad("Department") + "Avg Salary:", "=" * 36,
        pad("Harbour") + "$80,333 ($75,000 - M, $91,000 - F)",
        pad("Workshop") + "$43,333 ($31,000 - M, $49,500 - F)", "",
        "  ", pad("Department") + "Max Salary:", "=" * 36, pad("Harbour") + "91000", pad("Workshop") + "52000", ""]


def test_report_on_empty_snapshot(company):
    snap = snp.employee_snapshot(company, "1970-01-01")
    lines = rpt.report_lines(snap, "1970-01-01").orderBy("section", "line_no").collect()
    assert [r.line for r in lines if r.section == 0][3] == "--- Number employed: 0 (0 - M, 0 - F)"
    assert len(lines) == 5 + 3 + 4 * 3


def _snap_rows(spark, rows):
    return spark.createDataFrame(rows, "dept_no string, dept_name string, gender string, salary long, "
                                       "emp_no string, first_name string, last_name string")


def test_report_wording(spark):
    # Made-up cohorts: thousands separators, absent genders and gender U.
    rows = [("d1", "Department1", "M", 41000, "1", "a", "A"), ("d1", "Department1", "F", 28000, "2", "b", "B"),
            ("d1", "Department1", "F", 28000, "3", "c", "C"), ("d2", "Department2", "F", 78533, "4", "d", "D")]
    snap = _snap_rows(spark, rows)
    heads = {r.dept_no: r.line for r in rpt.report_headcount(snap).collect()}
    assert heads["d1"] == "Department1              3 (1 - M, 2 - F)"
    avgs = {r.dept_no: r.line for r in rpt.report_avg_salary(snap).collect()}
    assert avgs["d1"] == "Department1              $32,333 ($41,000 - M, $28,000 - F)"
    assert avgs["d2"] == "Department2              $78,533 ($0 - M, $78,533 - F)"
    maxes = {r.dept_no: r.line for r in rpt.report_max_salary(snap).collect()}
    assert maxes["d2"] == "Department2              78533"


def test_grand_total_with_separators(spark):
    rows = [("d1", "D", "M", 1, str(i), "a", "b") for i in range(8888)]
    rows += [("d1", "D", "F", 1, str(10000 + i), "a", "b") for i in range(9999)]
    line = [r.line for r in rpt.report_summary(_snap_rows(spark, rows), "2010-12-31").collect() if r.line_no == 2]
    assert line == ["--- Number employed: 18,887 (8,888 - M, 9,999 - F)"]


def test_gender_u_lowers_weighted_mean(spark):
    rows = [("d1", "D", g, 90, str(i), "a", "b") for i, g in enumerate("MFU")]
    got = met.avg_salary_by_dept(_snap_rows(spark, rows)).first()
    assert (got.avg_salary, got.avg_salary_all) == (60, 90)
    line = rpt.report_headcount(_snap_rows(spark, rows)).first().line
    assert line.endswith("3 (1 - M, 1 - F, 1 - U)")


def test_truncated_mean_and_floor_at_zero(spark):
    rows = [("d1", "D", "M", 1, "1", "a", "b"), ("d1", "D", "M", 2, "2", "a", "b"),
            ("d2", "D2", "F", -5, "3", "a", "b")]
    got = {r.dept_no: (r.avg_salary, r.max_salary) for r in met.dept_gender_metrics(_snap_rows(spark, rows)).collect()}
    assert got == {"d1": (1, 2), "d2": (-5, 0)}


def test_long_names_are_not_cut(spark):
    name = "A department name of thirty+"
    rows = [("d1", name, "M", 1, "1", "a", "b")]
    assert rpt.report_max_salary(_snap_rows(spark, rows)).first().line == name + "1"


def test_raise_day_new_row_wins(spark, company):
    # A raise on the as-of day: the old row ends and the new one starts that day.
    extra = spark.createDataFrame([("73", 200, D("1997-02-03"), D("2000-01-01")),
                                   ("73", 100, D("2000-01-01"), D("2014-10-10"))],
                                  "emp_no string, salary long, from_date date, to_date date")
    t = company.replace(salaries=company.salaries.where("emp_no <> '73'").unionByName(extra))
    snap = snp.employee_snapshot(t, "2000-01-01").where("emp_no = '73'").collect()
    assert [r.salary for r in snap] == [100]


def test_strict_snapshot_raises_on_gap(spark, company):
    t = company.replace(salaries=company.salaries.where("emp_no <> '73'").unionByName(
        spark.createDataFrame([("73", 1, D("1997-02-03"), D("1998-01-01"))],
                              "emp_no string, salary long, from_date date, to_date date")))
    with pytest.raises(snp.SnapshotGapError):
        snp.employee_snapshot(t, "2006-06-06", strict=True)
    gaps = {(r.emp_no, r.reason) for r in snp.snapshot_gaps(t, "2006-06-06").collect()}
    assert gaps == {("73", "salary_gap")}
    assert "73" not in {r.emp_no for r in snp.employee_snapshot(t, "2006-06-06").collect()}


def test_history_repeats_collapse(spark, company):
    # Two memberships, two titles and three salaries give 12 flat rows but short lists.
    t = company.replace(
        dept_emp=company.dept_emp.unionByName(spark.createDataFrame(
            [("73", "d010", D("2014-10-11"), D("2016-01-01"))], "emp_no string, dept_no string, from_date date, to_date date")),
        titles=company.titles.unionByName(spark.createDataFrame(
            [("73", "Senior", D("2014-10-11"), D("2016-01-01"))], "emp_no string, title string, from_date date, to_date date")),
        salaries=company.salaries.unionByName(spark.createDataFrame(
            [("73", 1, D("2014-10-11"), D("2015-06-01")), ("73", 2, D("2015-06-02"), D("2016-01-01"))],
            "emp_no string, salary long, from_date date, to_date date")))
    from workforce.operators.assignments import history_flat
    flat = history_flat(t.employees, t.departments, t.dept_emp, t.dept_manager, t.titles, t.salaries)
    assert flat.where("emp_no = '73'").count() == 12
    h = hst.employee_history(t).where("emp_no = '73'").first()
    assert (len(h.depts), len(h.titles), len(h.salaries), h.managed) == (2, 2, 3, [])


def test_blank_id_strict_history(spark, company):
    blank = company.replace(
        employees=company.employees.unionByName(company.employees.where("emp_no = '73'").selectExpr(
            "'' AS emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date")),
        dept_emp=company.dept_emp.unionByName(company.dept_emp.where("emp_no = '73'").selectExpr(
            "'' AS emp_no", "dept_no", "from_date", "to_date")),
        titles=company.titles.unionByName(company.titles.where("emp_no = '73'").selectExpr(
            "'' AS emp_no", "title", "from_date", "to_date")),
        salaries=company.salaries.unionByName(company.salaries.where("emp_no = '73'").selectExpr(
            "'' AS emp_no", "salary", "from_date", "to_date")))
    assert [tuple(r) for r in hst.blank_employee_ids(blank).collect()] == [("", 1, 1, 1)]
    with pytest.raises(hst.BlankEmployeeIdError):
        hst.employee_history(blank, strict=True)
