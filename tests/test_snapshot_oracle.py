"""As-of operators, joins and metrics against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from hr_tables import assert_same, data_dir, duck
from workforce import jobs
from workforce.operators import assignments as asg
from workforce.operators import metrics as met
from workforce.operators import snapshot as snp

AS_OF = "2024-12-31"

CASES = [
    (jobs.active_on, snp.ACTIVE_ON_SQL),
    (jobs.hired_as_of, snp.HIRED_AS_OF_SQL),
    (jobs.employed_as_of, snp.EMPLOYED_AS_OF_SQL),
    (jobs.asof_department, snp.ASOF_DEPARTMENT_SQL),
    (jobs.asof_title, snp.ASOF_TITLE_SQL),
    (jobs.asof_salary, snp.ASOF_SALARY_SQL),
    (jobs.asof_managed_dept, snp.ASOF_MANAGED_DEPT_SQL),
    (jobs.employee_snapshot, snp.EMPLOYEE_SNAPSHOT_ORACLE),
    (jobs.snapshot_gaps, snp.SNAPSHOT_GAPS_SQL),
    (jobs.active_managers, snp.ACTIVE_MANAGERS_SQL),
    (jobs.dept_gender_metrics, met.DEPT_GENDER_METRICS_SQL),
    (jobs.headcount_by_dept_gender, met.HEADCOUNT_BY_DEPT_GENDER_SQL),
    (jobs.avg_salary_by_dept_gender, met.AVG_SALARY_BY_DEPT_GENDER_SQL),
    (jobs.max_salary_by_dept_gender, met.MAX_SALARY_BY_DEPT_GENDER_SQL),
    (jobs.headcount_by_gender, met.HEADCOUNT_BY_GENDER_SQL),
    (jobs.headcount_total, met.HEADCOUNT_TOTAL_SQL),
    (jobs.headcount_by_dept, met.HEADCOUNT_BY_DEPT_SQL),
    (jobs.avg_salary_by_dept, met.AVG_SALARY_BY_DEPT_SQL),
    (jobs.max_salary_by_dept, met.MAX_SALARY_BY_DEPT_SQL),
    (jobs.headcount_sorted, met.HEADCOUNT_SORTED_SQL),
    (jobs.cohort_members, met.COHORT_MEMBERS_SQL),
]

UNDATED = [
    (jobs.dept_assignments, asg.DEPT_ASSIGNMENTS_SQL),
    (jobs.manager_assignments, asg.MANAGER_ASSIGNMENTS_SQL),
    (jobs.join_management, asg.JOIN_MANAGEMENT_SQL),
    (jobs.join_salaries, asg.JOIN_SALARIES_SQL),
    (jobs.join_titles, asg.JOIN_TITLES_SQL),
    (jobs.history_flat, asg.HISTORY_FLAT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dated_matches_oracle(spark, scale, job, sql):
    path = data_dir(scale)
    assert_same(job(spark, path, AS_OF), duck(path), sql.format(as_of=AS_OF))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", UNDATED, ids=[c[0].__name__ for c in UNDATED])
def test_joins_match_oracle(spark, scale, job, sql):
    path = data_dir(scale)
    assert_same(job(spark, path), duck(path), sql)


def test_other_dates(spark, sf0001):
    for as_of in ["1990-01-01", "2005-06-30", "2026-12-31", "1980-01-01"]:
        assert_same(jobs.dept_gender_metrics(spark, sf0001, as_of), duck(sf0001),
                    met.DEPT_GENDER_METRICS_SQL.format(as_of=as_of))
