"""Careers, payroll and management terms against DuckDB statements or brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hr_tables import HR_TABLES, assert_same, data_dir, duck
from workforce import jobs
from workforce.operators import careers, payroll, trends
from workforce.operators.snapshot import EMPLOYEE_SNAPSHOT_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.time_to_promotion, careers.TIME_TO_PROMOTION_SQL),
                                     (jobs.retention_gap_by_dept, careers.RETENTION_GAP_BY_DEPT_SQL),
                                     (jobs.manager_term_turnover, trends.MANAGER_TERM_TURNOVER_SQL)],
                         ids=["time_to_promotion", "retention_gap_by_dept", "manager_term_turnover"])
def test_matches_statement(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gender_pay_report(spark, scale):
    con = duck(data_dir(scale))
    for year in range(1990, 2027):
        what = "INSERT INTO snapshots" if year > 1990 else "CREATE TABLE snapshots AS"
        con.execute(f"{what} {EMPLOYEE_SNAPSHOT_SQL.format(as_of=f'{year}-12-31')} SELECT as_of, emp_no, gender, salary FROM snapshot")
    assert_same(jobs.gender_pay_report(spark, data_dir(scale)), con, payroll.GENDER_PAY_REPORT_SQL)


def test_gender_pay_report_with_equal_salaries(spark, sf0001):
    """Everyone earns the same here, so that all quarters end among equals."""
    from pyspark.sql import functions as F
    from workforce.sources.tables import read_tables
    t = read_tables(spark, sf0001)
    t = t.replace(salaries=t.salaries.withColumn("salary", F.lit(100).cast("long")))
    con = duck(sf0001)
    con.execute("CREATE TABLE flat AS SELECT emp_no, 100::BIGINT AS salary, from_date, to_date FROM salaries")
    con.execute("DROP VIEW salaries; ALTER TABLE flat RENAME TO salaries")
    for year in (2010, 2011):
        what = "INSERT INTO snapshots" if year > 2010 else "CREATE TABLE snapshots AS"
        con.execute(f"{what} {EMPLOYEE_SNAPSHOT_SQL.format(as_of=f'{year}-12-31')} SELECT as_of, emp_no, gender, salary FROM snapshot")
    assert_same(payroll.gender_pay_report(t, 2010, 2011), con, payroll.GENDER_PAY_REPORT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_career_paths_against_all_subsequences(spark, scale):
    con = duck(data_dir(scale))
    gender = dict(con.execute("SELECT DISTINCT emp_no, gender FROM employees").fetchall())
    careers_ = defaultdict(list)
    for emp, title, *_ in sorted({(e, t.strip().lower(), f, u) for e, t, f, u in con.execute(
            "SELECT emp_no, title, from_date, to_date FROM titles").fetchall()}, key=lambda r: (r[0], r[2], r[3], r[1])):
        if careers_[emp][-1:] != [title]:
            careers_[emp].append(title)
    people, women, men = Counter(), Counter(), Counter()
    for emp, career in careers_.items():
        for path in {p for n in range(1, len(career) + 1) for p in combinations(career, n)}:
            people[path] += 1
            women[path] += gender.get(emp) == "F"
            men[path] += gender.get(emp) == "M"
    expected = {p: (n, women[p], men[p]) for p, n in people.items() if n >= 0.01 * len(careers_)}
    found = jobs.career_paths(spark, data_dir(scale)).collect()
    assert len(found) == len(expected) and {tuple(r.path): (r.people, r.women, r.men) for r in found} == expected
