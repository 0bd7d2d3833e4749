"""Resolve everyone's state on one date: the employee snapshot and its parts.

A person is employed on ``d`` when hired on or before ``d`` and holding a
membership of a known department valid on ``d``. The snapshot adds the
person's department, title, non-null salary and (optionally) managed
department on ``d``; each is the winning row among those valid on ``d``
(latest start, then latest end, then greatest value). Interval filters run
on the flat tables before any shuffle, so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.temporal import active_on, date_lit, is_active, pick_latest
from workforce.operators.assignments import (PERSON_COLS, dept_assignments, distinct_people,
                                             manager_assignments)
from workforce.sources.tables import HrTables

SNAPSHOT_COLS = PERSON_COLS + [
    "dept_no", "dept_name", "title", "salary", "managed_dept_no", "managed_dept_name", "as_of",
    "dept_from", "dept_to", "managed_from", "managed_to", "title_from", "title_to",
    "salary_from", "salary_to"]


class SnapshotGapError(ValueError):
    """Raised by a strict snapshot when an employed person lacks a title or salary on the date."""


def hired_as_of(employees: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Distinct people hired on or before ``as_of``."""
    return distinct_people(employees.where(F.col("hire_date") <= date_lit(as_of)))


def employed_as_of(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame,
                   as_of: str | _dt.date) -> DataFrame:
    """Hired people with a membership of a known department valid on ``as_of``."""
    members = dept_assignments(active_on(dept_emp, as_of), departments).select("emp_no")
    return hired_as_of(employees, as_of).join(members, "emp_no", "left_semi")


def asof_department(dept_emp: DataFrame, departments: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Each person's single home department on ``as_of``."""
    rows = dept_assignments(active_on(dept_emp, as_of), departments)
    return pick_latest(rows, ["emp_no"], "dept_no").select(
        "emp_no", "dept_no", "dept_name", F.col("from_date").alias("dept_from"),
        F.col("to_date").alias("dept_to"))


def asof_title(titles: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Each person's single title on ``as_of``."""
    return pick_latest(active_on(titles, as_of), ["emp_no"], "title").select(
        "emp_no", "title", F.col("from_date").alias("title_from"), F.col("to_date").alias("title_to"))


def asof_salary(salaries: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Each person's single non-null salary on ``as_of``; on a raise day the new row wins."""
    rows = active_on(salaries.where(F.col("salary").isNotNull()), as_of)
    return pick_latest(rows, ["emp_no"], "salary").select(
        "emp_no", "salary", F.col("from_date").alias("salary_from"), F.col("to_date").alias("salary_to"))


def asof_managed_dept(dept_manager: DataFrame, departments: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """At most one managed department per person on ``as_of``."""
    rows = manager_assignments(active_on(dept_manager, as_of), departments)
    return pick_latest(rows, ["emp_no"], "dept_no").select(
        "emp_no", F.col("dept_no").alias("managed_dept_no"), F.col("dept_name").alias("managed_dept_name"),
        F.col("from_date").alias("managed_from"), F.col("to_date").alias("managed_to"))


def active_picks(t: HrTables, as_of: str | _dt.date) -> DataFrame:
    """Per person, the winning active department, title, salary and managed department on ``as_of``.

    The four tables' active rows are stacked and reduced by one
    ``groupBy(emp_no)``: the winner of each table is ``max`` of a struct that
    starts with (start, end, value), which is exactly the picking order. The
    maxima are combined inside every task before one shuffle on ``emp_no``.
    """
    null = {name: F.lit(None).cast(kind) for name, kind in (
        ("d", "struct<from_date:date,to_date:date,dept_no:string,dept_name:string>"),
        ("t", "struct<from_date:date,to_date:date,title:string>"),
        ("s", "struct<from_date:date,to_date:date,salary:bigint>"),
        ("m", "struct<from_date:date,to_date:date,dept_no:string,dept_name:string>"))}

    def stack(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
        return df.select("emp_no", *[(F.struct("from_date", "to_date", *fields) if n == name else null[n]).alias(n)
                                     for n in null])

    parts = [
        stack(dept_assignments(active_on(t.dept_emp, as_of), t.departments), "d", ["dept_no", "dept_name"]),
        stack(active_on(t.titles, as_of), "t", ["title"]),
        stack(active_on(t.salaries.where(F.col("salary").isNotNull()), as_of), "s", ["salary"]),
        stack(manager_assignments(active_on(t.dept_manager, as_of), t.departments), "m", ["dept_no", "dept_name"]),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("emp_no").agg(*[F.max(n).alias(n) for n in null])


def employee_snapshot(t: HrTables, as_of: str | _dt.date, strict: bool = False) -> DataFrame:
    """Full state of everyone employed on ``as_of`` who has a title and salary then.

    The four picks come from one aggregation (:func:`active_picks`) keyed by
    ``emp_no``; the people table joins on the same key. With ``strict=True``
    the call first checks that no employed person lacks an active title or
    salary and raises :class:`SnapshotGapError` otherwise (people with no
    title or salary ever are dropped in both modes).
    """
    if strict:
        gaps = snapshot_gaps(t, as_of).where(F.col("reason").endswith("_gap"))
        if not gaps.isEmpty():
            raise SnapshotGapError(f"employed people lack an active title or salary on {as_of}")
    picks = active_picks(t, as_of).where(F.col("d").isNotNull() & F.col("t").isNotNull() & F.col("s").isNotNull())
    snap = hired_as_of(t.employees, as_of).join(picks, "emp_no")
    return snap.select(
        *PERSON_COLS, F.col("d.dept_no").alias("dept_no"), F.col("d.dept_name").alias("dept_name"),
        F.col("t.title").alias("title"), F.col("s.salary").alias("salary"),
        F.col("m.dept_no").alias("managed_dept_no"), F.col("m.dept_name").alias("managed_dept_name"),
        date_lit(as_of).alias("as_of"), F.col("d.from_date").alias("dept_from"), F.col("d.to_date").alias("dept_to"),
        F.col("m.from_date").alias("managed_from"), F.col("m.to_date").alias("managed_to"),
        F.col("t.from_date").alias("title_from"), F.col("t.to_date").alias("title_to"),
        F.col("s.from_date").alias("salary_from"), F.col("s.to_date").alias("salary_to"))


def snapshot_gaps(t: HrTables, as_of: str | _dt.date) -> DataFrame:
    """Employed people missing from the snapshot for lack of a title or salary.

    Reasons: ``title_never`` / ``salary_never`` when the person has no row at
    all, ``title_gap`` / ``salary_gap`` when rows exist but none is active.
    Salary rows with a null amount count as absent. Title and pay coverage
    come from one stacked aggregation per person (any row, any active row),
    combined inside each task before the shuffle.
    """
    day = date_lit(as_of)
    employed = employed_as_of(t.employees, t.departments, t.dept_emp, as_of).select("emp_no")
    active = F.coalesce(is_active(day), F.lit(False))
    stacked = (t.titles.select("emp_no", F.lit("title").alias("kind"), active.alias("active"))
               .unionByName(t.salaries.where(F.col("salary").isNotNull())
                            .select("emp_no", F.lit("salary").alias("kind"), active.alias("active"))))
    coverage = stacked.groupBy("emp_no").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("active"))).alias(f"{k}_active") for k in ("title", "salary")])
    joined = employed.join(coverage, "emp_no", "left")
    reasons = F.array(
        F.when(F.col("title_active").isNull(), F.lit("title_never"))
         .when(~F.col("title_active"), F.lit("title_gap")),
        F.when(F.col("salary_active").isNull(), F.lit("salary_never"))
         .when(~F.col("salary_active"), F.lit("salary_gap")))
    return (joined.select("emp_no", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()))


def active_managers(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows of people who manage a department on the date."""
    return snapshot.where(F.col("managed_dept_no").isNotNull())


# DuckDB statement of the employee snapshot on DATE '{as_of}', over tables
# registered under their own names; the other DuckDB statements build on it.
EMPLOYEE_SNAPSHOT_SQL = """
WITH people AS (
  SELECT DISTINCT emp_no, birth_date, first_name, last_name, gender, hire_date
  FROM employees WHERE hire_date <= DATE '{as_of}'
), dept AS (
  SELECT e.emp_no, e.dept_no, d.dept_name, e.from_date AS dept_from, e.to_date AS dept_to
  FROM dept_emp e JOIN departments d ON e.dept_no = d.dept_no
  WHERE e.from_date <= DATE '{as_of}' AND e.to_date >= DATE '{as_of}'
  QUALIFY row_number() OVER (PARTITION BY e.emp_no ORDER BY e.from_date DESC, e.to_date DESC, e.dept_no DESC) = 1
), ttl AS (
  SELECT emp_no, title, from_date AS title_from, to_date AS title_to FROM titles
  WHERE from_date <= DATE '{as_of}' AND to_date >= DATE '{as_of}'
  QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, to_date DESC, title DESC) = 1
), pay AS (
  SELECT emp_no, salary, from_date AS salary_from, to_date AS salary_to FROM salaries
  WHERE salary IS NOT NULL AND from_date <= DATE '{as_of}' AND to_date >= DATE '{as_of}'
  QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, to_date DESC, salary DESC) = 1
), mgr AS (
  SELECT m.emp_no, m.dept_no AS managed_dept_no, d.dept_name AS managed_dept_name,
         m.from_date AS managed_from, m.to_date AS managed_to
  FROM dept_manager m JOIN departments d ON m.dept_no = d.dept_no
  WHERE m.from_date <= DATE '{as_of}' AND m.to_date >= DATE '{as_of}'
  QUALIFY row_number() OVER (PARTITION BY m.emp_no ORDER BY m.from_date DESC, m.to_date DESC, m.dept_no DESC) = 1
), snapshot AS (
  SELECT p.emp_no, p.birth_date, p.first_name, p.last_name, p.gender, p.hire_date,
         dept.dept_no, dept.dept_name, ttl.title, pay.salary, mgr.managed_dept_no, mgr.managed_dept_name,
         DATE '{as_of}' AS as_of, dept.dept_from, dept.dept_to, mgr.managed_from, mgr.managed_to,
         ttl.title_from, ttl.title_to, pay.salary_from, pay.salary_to
  FROM people p JOIN dept ON p.emp_no = dept.emp_no JOIN ttl ON p.emp_no = ttl.emp_no
  JOIN pay ON p.emp_no = pay.emp_no LEFT JOIN mgr ON p.emp_no = mgr.emp_no
)
"""

EMPLOYEE_SNAPSHOT_ORACLE = EMPLOYEE_SNAPSHOT_SQL + "SELECT * FROM snapshot"

# DuckDB statement of snapshot_gaps on DATE '{as_of}'.
SNAPSHOT_GAPS_SQL = """
WITH employed AS (
  SELECT DISTINCT e.emp_no FROM employees e
  WHERE e.hire_date <= DATE '{as_of}' AND e.emp_no IN (
    SELECT m.emp_no FROM dept_emp m JOIN departments d ON m.dept_no = d.dept_no
    WHERE m.from_date <= DATE '{as_of}' AND m.to_date >= DATE '{as_of}')
), t AS (
  SELECT emp_no, bool_or(coalesce(from_date <= DATE '{as_of}' AND to_date >= DATE '{as_of}', false)) AS act
  FROM titles GROUP BY emp_no
), s AS (
  SELECT emp_no, bool_or(coalesce(from_date <= DATE '{as_of}' AND to_date >= DATE '{as_of}', false)) AS act
  FROM salaries WHERE salary IS NOT NULL GROUP BY emp_no
)
SELECT e.emp_no, CASE WHEN t.act IS NULL THEN 'title_never' ELSE 'title_gap' END AS reason
FROM employed e LEFT JOIN t ON e.emp_no = t.emp_no WHERE t.act IS NULL OR NOT t.act
UNION ALL
SELECT e.emp_no, CASE WHEN s.act IS NULL THEN 'salary_never' ELSE 'salary_gap' END
FROM employed e LEFT JOIN s ON e.emp_no = s.emp_no WHERE s.act IS NULL OR NOT s.act
"""

# DuckDB statements of the simpler as-of operators on DATE '{as_of}'.
ACTIVE_ON_SQL = """
SELECT * FROM dept_emp WHERE from_date <= DATE '{as_of}' AND to_date >= DATE '{as_of}'
"""

HIRED_AS_OF_SQL = """
SELECT DISTINCT emp_no, birth_date, first_name, last_name, gender, hire_date
FROM employees WHERE hire_date <= DATE '{as_of}'
"""

EMPLOYED_AS_OF_SQL = """
SELECT DISTINCT emp_no, birth_date, first_name, last_name, gender, hire_date
FROM employees WHERE hire_date <= DATE '{as_of}' AND emp_no IN (
  SELECT m.emp_no FROM dept_emp m JOIN departments d ON m.dept_no = d.dept_no
  WHERE m.from_date <= DATE '{as_of}' AND m.to_date >= DATE '{as_of}')
"""

ASOF_DEPARTMENT_SQL = EMPLOYEE_SNAPSHOT_SQL + "SELECT * FROM dept"
ASOF_TITLE_SQL = EMPLOYEE_SNAPSHOT_SQL + "SELECT * FROM ttl"
ASOF_SALARY_SQL = EMPLOYEE_SNAPSHOT_SQL + "SELECT * FROM pay"
ASOF_MANAGED_DEPT_SQL = EMPLOYEE_SNAPSHOT_SQL + "SELECT * FROM mgr"
ACTIVE_MANAGERS_SQL = EMPLOYEE_SNAPSHOT_SQL + "SELECT * FROM snapshot WHERE managed_dept_no IS NOT NULL"
