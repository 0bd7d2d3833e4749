"""Joins of the HR tables to their dimensions and to each other.

Departments are a small dimension: the joins below leave the strategy to
Spark, which broadcasts the side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise falls back to a
shuffle join, so the broadcast is always size-checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON_COLS = ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"]

# Salary rows of one person that are joined in one group; longer pay histories are split.
GROUP_ROWS = 500


def distinct_people(employees: DataFrame) -> DataFrame:
    """One row per ``emp_no``.

    Repeated employees rows are identical copies, so a whole-row ``distinct``
    is exact. It collapses copies inside each task before the shuffle, so a
    person with any number of copies sends at most one row per task; the
    small de-duplicated table is then shuffled again on ``emp_no`` for joins.
    """
    return employees.select(*PERSON_COLS).distinct()


def dept_assignments(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Memberships of known departments, with the department name added."""
    return (dept_emp.join(departments.select("dept_no", "dept_name"), "dept_no")
            .select("emp_no", "dept_no", "dept_name", "from_date", "to_date"))


def manager_assignments(dept_manager: DataFrame, departments: DataFrame) -> DataFrame:
    """Management terms of known departments, with the department name added."""
    return (dept_manager.join(departments.select("dept_no", "dept_name"), "dept_no")
            .select("emp_no", "dept_no", "dept_name", "from_date", "to_date"))


def join_management(employees: DataFrame, dept_manager: DataFrame, departments: DataFrame) -> DataFrame:
    """Every person with each management term; non-managers once with null terms."""
    terms = manager_assignments(dept_manager, departments).select(
        "emp_no", F.col("dept_no").alias("managed_dept_no"), F.col("dept_name").alias("managed_dept_name"),
        F.col("from_date").alias("managed_from"), F.col("to_date").alias("managed_to"))
    return distinct_people(employees).join(terms, "emp_no", "left")


def _pay_groups(salaries: DataFrame) -> DataFrame:
    """``emp_no, _groups`` of the few people whose pay history is split, and into how many groups."""
    rows = salaries.groupBy("emp_no").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS)
    return rows.select("emp_no", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias("_groups"))


def _for_every_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row once, or once for every group of its person's pay history."""
    last = F.coalesce("_groups", F.lit(1)) - 1
    return rows.join(groups, "emp_no", "left").withColumn("_group", F.explode(F.sequence(F.lit(0), last))).drop("_groups")


def _grouped_salaries(employees: DataFrame, dept_manager: DataFrame, departments: DataFrame,
                      salaries: DataFrame) -> DataFrame:
    """People with their management terms and salary rows, spread by ``emp_no`` and ``_group``."""
    groups = _pay_groups(salaries)
    pay = salaries.select("emp_no", "salary", F.col("from_date").alias("salary_from"),
                          F.col("to_date").alias("salary_to")).join(groups, "emp_no", "left")
    own = F.pmod(F.xxhash64("salary", "salary_from", "salary_to"), F.coalesce("_groups", F.lit(1))).cast("int")
    pay = pay.withColumn("_group", own).drop("_groups")
    return _for_every_group(join_management(employees, dept_manager, departments), groups).join(pay, ["emp_no", "_group"])


def join_salaries(employees: DataFrame, dept_manager: DataFrame, departments: DataFrame,
                  salaries: DataFrame) -> DataFrame:
    """:func:`join_management` paired with every salary row; the never paid drop out."""
    return _grouped_salaries(employees, dept_manager, departments, salaries).drop("_group")


def _grouped_titles(employees: DataFrame, dept_manager: DataFrame, departments: DataFrame,
                   salaries: DataFrame, titles: DataFrame) -> DataFrame:
    ttl = titles.select("emp_no", "title", F.col("from_date").alias("title_from"),
                        F.col("to_date").alias("title_to"))
    paid = _grouped_salaries(employees, dept_manager, departments, salaries)
    return paid.join(_for_every_group(ttl, _pay_groups(salaries)), ["emp_no", "_group"])


def join_titles(employees: DataFrame, dept_manager: DataFrame, departments: DataFrame,
                salaries: DataFrame, titles: DataFrame) -> DataFrame:
    """:func:`join_salaries` paired with every title row; the never titled drop out."""
    return _grouped_titles(employees, dept_manager, departments, salaries, titles).drop("_group")


HISTORY_FLAT_COLS = PERSON_COLS + [
    "dept_no", "dept_name", "dept_from", "dept_to", "managed_dept_no", "managed_dept_name",
    "managed_from", "managed_to", "salary", "salary_from", "salary_to", "title", "title_from", "title_to"]


def history_flat(employees: DataFrame, departments: DataFrame, dept_emp: DataFrame,
                 dept_manager: DataFrame, titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """The undated product of each person's memberships, terms, salaries and titles.

    Its size is the per-person product of the four histories. A very long pay
    history is split into groups of about ``GROUP_ROWS`` rows, each joined by itself, so it
    doesn't end up in one task; all other people are joined as they are.
    """
    depts = dept_assignments(dept_emp, departments).select(
        "emp_no", "dept_no", "dept_name", F.col("from_date").alias("dept_from"), F.col("to_date").alias("dept_to"))
    rest = _grouped_titles(employees, dept_manager, departments, salaries, titles)
    return _for_every_group(depts, _pay_groups(salaries)).join(rest, ["emp_no", "_group"]).select(*HISTORY_FLAT_COLS)


# DuckDB statements of the joins, over tables registered under their names.
DEPT_ASSIGNMENTS_SQL = """
SELECT e.emp_no, e.dept_no, d.dept_name, e.from_date, e.to_date
FROM dept_emp e JOIN departments d ON e.dept_no = d.dept_no
"""

MANAGER_ASSIGNMENTS_SQL = """
SELECT m.emp_no, m.dept_no, d.dept_name, m.from_date, m.to_date
FROM dept_manager m JOIN departments d ON m.dept_no = d.dept_no
"""

_JOIN_MANAGEMENT_CTE = """
WITH people AS (SELECT DISTINCT emp_no, birth_date, first_name, last_name, gender, hire_date FROM employees),
terms AS (
  SELECT m.emp_no, m.dept_no AS managed_dept_no, d.dept_name AS managed_dept_name,
         m.from_date AS managed_from, m.to_date AS managed_to
  FROM dept_manager m JOIN departments d ON m.dept_no = d.dept_no
), jm AS (
  SELECT p.*, t.managed_dept_no, t.managed_dept_name, t.managed_from, t.managed_to
  FROM people p LEFT JOIN terms t ON p.emp_no = t.emp_no
), js AS (
  SELECT jm.*, s.salary, s.from_date AS salary_from, s.to_date AS salary_to
  FROM jm JOIN salaries s ON jm.emp_no = s.emp_no
), jt AS (
  SELECT js.*, t.title, t.from_date AS title_from, t.to_date AS title_to
  FROM js JOIN titles t ON js.emp_no = t.emp_no
)
"""

JOIN_MANAGEMENT_SQL = _JOIN_MANAGEMENT_CTE + "SELECT * FROM jm"
JOIN_SALARIES_SQL = _JOIN_MANAGEMENT_CTE + "SELECT * FROM js"
JOIN_TITLES_SQL = _JOIN_MANAGEMENT_CTE + "SELECT * FROM jt"
HISTORY_FLAT_SQL = _JOIN_MANAGEMENT_CTE + """
SELECT jt.emp_no, jt.birth_date, jt.first_name, jt.last_name, jt.gender, jt.hire_date,
       e.dept_no, d.dept_name, e.from_date AS dept_from, e.to_date AS dept_to,
       jt.managed_dept_no, jt.managed_dept_name, jt.managed_from, jt.managed_to,
       jt.salary, jt.salary_from, jt.salary_to, jt.title, jt.title_from, jt.title_to
FROM dept_emp e JOIN departments d ON e.dept_no = d.dept_no JOIN jt ON e.emp_no = jt.emp_no
"""
