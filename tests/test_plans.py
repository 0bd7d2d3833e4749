"""Plan and invariant checks: no Python in the core jobs, pushed filters, stable results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from workforce import jobs
from workforce.operators import history as hst
from workforce.operators import snapshot as snp
from workforce.sources.tables import read_tables

AS_OF = "2024-12-31"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["employee_snapshot", "dept_gender_metrics", "report_lines", "snapshot_gaps",
                                  "headcount_by_year", "dump_rejects", "load_salaries", "overlapping_intervals",
                                  "salary_coverage_gaps", "pay_rank_within_dept", "history_table_build"])
def test_core_jobs_run_without_python(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_as_of_bounds_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs.asof_salary(spark, sf0001, AS_OF))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThanOrEqual(from_date,2024-12-31)" in plan
    assert "GreaterThanOrEqual(to_date,2024-12-31)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.headcount_by_gender(spark, sf0001, AS_OF))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "salaries" in line]
    assert scans and all("ReadSchema: struct<emp_no:string,salary:bigint,from_date:date,to_date:date>" in s
                         for s in scans)


def test_top_one_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.asof_title(spark, sf0001, AS_OF))
    assert plan.count("WindowGroupLimit") >= 2


def test_one_snapshot_row_per_person(spark, odd):
    snap = jobs.employee_snapshot(spark, odd, AS_OF)
    assert snap.count() == snap.select("emp_no").distinct().count()


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    t = read_tables(spark, sf001)
    shuffled = t.replace(**{name: getattr(t, name).repartition(7, F.rand(3))
                            for name in ("employees", "dept_emp", "titles", "salaries")})
    a = snp.employee_snapshot(t, AS_OF)
    b = snp.employee_snapshot(shuffled, AS_OF)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    h1 = hst.snapshot_from_history(hst.employee_history(shuffled), AS_OF)
    assert h1.exceptAll(a).isEmpty() and a.exceptAll(h1).isEmpty()
