"""Trend and pay analytics against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from hr_tables import assert_same, data_dir, duck
from workforce import jobs
from workforce.operators import history as hst
from workforce.operators import pay
from workforce.operators import trends as trd

AS_OF = "2024-12-31"

DATED = [
    (jobs.tenure_by_dept_gender, pay.TENURE_BY_DEPT_GENDER_SQL),
    (jobs.headcount_by_age_band, pay.HEADCOUNT_BY_AGE_BAND_SQL),
    (jobs.pay_gap_by_title, pay.PAY_GAP_BY_TITLE_SQL),
    (jobs.pay_gap_by_dept, pay.PAY_GAP_BY_DEPT_SQL),
    (jobs.salary_percentiles_by_dept_gender, pay.SALARY_PERCENTILES_BY_DEPT_GENDER_SQL),
    (jobs.salary_band_histogram, pay.SALARY_BAND_HISTOGRAM_SQL),
    (jobs.top_earners_by_dept, pay.TOP_EARNERS_BY_DEPT_SQL),
    (jobs.pay_rank_within_dept, pay.PAY_RANK_WITHIN_DEPT_SQL),
    (jobs.salary_outliers, pay.SALARY_OUTLIERS_SQL),
    (jobs.title_mix_by_gender, pay.TITLE_MIX_BY_GENDER_SQL),
    (jobs.manager_span_of_control, pay.MANAGER_SPAN_OF_CONTROL_SQL),
]

UNDATED = [
    (jobs.hires_by_year_gender, trd.HIRES_BY_YEAR_GENDER_SQL),
    (jobs.separations_by_year_gender, trd.SEPARATIONS_BY_YEAR_GENDER_SQL),
    (jobs.headcount_by_year, trd.HEADCOUNT_BY_YEAR_SQL),
    (jobs.retention_by_hire_cohort, trd.RETENTION_BY_HIRE_COHORT_SQL),
    (jobs.title_changes_by_gender, trd.TITLE_CHANGES_BY_GENDER_SQL),
    (jobs.raise_stats_by_gender, trd.RAISE_STATS_BY_GENDER_SQL),
    (jobs.manager_gender_share_by_year, trd.MANAGER_GENDER_SHARE_BY_YEAR_SQL),
    (jobs.dept_transfers, trd.DEPT_TRANSFERS_SQL),
    (jobs.pay_by_years_of_service, trd.PAY_BY_YEARS_OF_SERVICE_SQL),
    (jobs.manager_coverage_by_year, trd.MANAGER_COVERAGE_BY_YEAR_SQL),
    (jobs.manager_tenure, trd.MANAGER_TENURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", DATED, ids=[c[0].__name__ for c in DATED])
def test_dated_matches_oracle(spark, scale, job, sql):
    path = data_dir(scale)
    assert_same(job(spark, path, AS_OF), duck(path), sql.format(as_of=AS_OF))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", UNDATED, ids=[c[0].__name__ for c in UNDATED])
def test_undated_matches_oracle(spark, scale, job, sql):
    path = data_dir(scale)
    assert_same(job(spark, path), duck(path), sql)


def test_history_matches_oracle(spark, odd):
    got = {r.emp_no: r for r in jobs.history_table_build(spark, odd).collect()}
    want = duck(odd).execute(hst.EMPLOYEE_HISTORY_SQL).fetchall()
    assert len(got) == len(want)
    for row in want:
        g = got[row[0]]
        assert tuple(g)[:6] == row[:6]
        for i, name in enumerate(["depts", "managed", "titles", "salaries"]):
            assert [tuple(x) for x in g[name]] == [tuple(x.values()) for x in row[6 + i]]


def test_snapshot_from_history_equals_flat(spark, odd):
    a = jobs.snapshot_from_history(spark, odd, AS_OF)
    b = jobs.employee_snapshot(spark, odd, AS_OF)
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_blank_employee_id(spark, odd):
    rows = jobs.blank_employee_ids(spark, odd).collect()
    assert [r.emp_no for r in rows] == [""]


def test_approx_quantiles_within_one_percent(spark, sf001):
    snap = jobs.employee_snapshot(spark, sf001, AS_OF)
    approx = {r.dept_no: r for r in jobs.approx_salary_quantiles(spark, sf001, AS_OF).collect()}
    by_dept = {}
    for r in snap.select("dept_no", "salary").collect():
        by_dept.setdefault(r.dept_no, []).append(r.salary)
    import math
    for dept, values in by_dept.items():
        values.sort()
        n = len(values)
        assert approx[dept].people == n
        for p, got in ((0.5, approx[dept].p50), (0.9, approx[dept].p90)):
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_headcount_flow_reconciles(spark, sf0001):
    flow = jobs.headcount_flow_by_month(spark, sf0001, "2019-01-31", "2020-12-31")
    rows = flow.collect()
    assert rows
    for r in rows:
        assert r.closing == r.opening + r.joined + r.moved_in - r.left - r.moved_out
    from workforce.operators import snapshot as snp
    from workforce.sources.tables import read_tables
    t = read_tables(spark, sf0001)
    for day, prev in (("2019-06-30", "2019-05-31"), ("2020-12-31", "2020-11-30")):
        a = {r.emp_no: r.dept_no for r in snp.employee_snapshot(t, prev).collect()}
        b = {r.emp_no: r.dept_no for r in snp.employee_snapshot(t, day).collect()}
        want = {}
        for e in a.keys() | b.keys():
            x, y = a.get(e), b.get(e)
            if y is not None:
                w = want.setdefault(y, [0] * 6)
                w[5] += 1
                w[1] += x is None
                w[2] += x is not None and x != y
            if x is not None:
                w = want.setdefault(x, [0] * 6)
                w[0] += 1
                w[3] += y is None
                w[4] += y is not None and x != y
        got = {r.dept_no: [r.opening, r.joined, r.moved_in, r.left, r.moved_out, r.closing]
               for r in rows if str(r.as_of) == day}
        assert got == want


def test_dept_transfers_same_start_day(spark):
    # Made-up memberships: two rows share a start day, then two more share the next one.
    import datetime as dt
    from workforce.operators import trends
    rows = [("x", "d1", "2020-01-01", "2020-06-30"), ("x", "d2", "2020-01-01", "2020-12-31"),
            ("x", "d2", "2021-01-01", "2021-03-31"), ("x", "d3", "2021-01-01", "2022-01-01"),
            ("x", "d1", "2022-01-02", "9999-01-01"), ("y", "d3", "2020-05-05", "2020-05-05")]
    de = spark.createDataFrame(rows, "emp_no string, dept_no string, f string, t string").selectExpr(
        "emp_no", "dept_no", "cast(f as date) AS from_date", "cast(t as date) AS to_date")
    deps = spark.createDataFrame([("d1", "A"), ("d2", "B"), ("d3", "C")], "dept_no string, dept_name string")
    got = {tuple(r) for r in trends.dept_transfers(deps, de).collect()}
    ordered = sorted((r for r in rows if r[0] == "x"), key=lambda r: (r[2], r[3], r[1]))
    want = {}
    for a, b in zip(ordered, ordered[1:]):
        if a[1] != b[1]:
            key = (dt.date.fromisoformat(b[2]).year, a[1], b[1])
            want[key] = want.get(key, 0) + 1
    assert got == {(y, f, t, n) for (y, f, t), n in want.items()}
