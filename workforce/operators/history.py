"""One nested history record per person, and the snapshot taken from it.

Each list holds the person's distinct rows sorted ascending by the struct
fields in order (start, end, value), so the winning active row on a date is
simply ``array_max`` of the active entries. Rows are de-duplicated before
they are collected, which is a partial hash aggregate on every task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.temporal import date_lit
from workforce.operators.assignments import PERSON_COLS, dept_assignments, distinct_people, manager_assignments
from workforce.operators.snapshot import SNAPSHOT_COLS
from workforce.sources.tables import HrTables

HISTORY_COLS = PERSON_COLS + ["depts", "managed", "titles", "salaries"]


class BlankEmployeeIdError(ValueError):
    """Raised by a strict history build when a history has the empty employee id."""


DEPT_ENTRY = "struct<from_date:date,to_date:date,dept_no:string,dept_name:string>"
LIST_TYPES = {"depts": DEPT_ENTRY, "managed": DEPT_ENTRY,
              "titles": "struct<from_date:date,to_date:date,title:string>",
              "salaries": "struct<from_date:date,to_date:date,salary:bigint>"}


def employee_history(t: HrTables, strict: bool = False) -> DataFrame:
    """One row per person with an employees row, a known membership, a title and a salary.

    Dates are not compared. ``managed`` is ``[]`` for people who never
    managed a known department. The four tables are stacked and all four
    lists are built by one ``groupBy(emp_no)``: ``collect_set`` drops
    repeated rows inside every task before the single shuffle, and
    ``sort_array`` orders each list by its struct fields. With
    ``strict=True`` a history with the empty employee id raises
    :class:`BlankEmployeeIdError`.
    """
    if strict and not blank_employee_ids(t).isEmpty():
        raise BlankEmployeeIdError("a history has the empty employee id")
    null = {name: F.lit(None).cast(kind) for name, kind in LIST_TYPES.items()}

    def stack(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
        return df.select("emp_no", *[(F.struct("from_date", "to_date", *fields) if n == name else null[n]).alias(n)
                                     for n in null])

    parts = [stack(dept_assignments(t.dept_emp, t.departments), "depts", ["dept_no", "dept_name"]),
             stack(manager_assignments(t.dept_manager, t.departments), "managed", ["dept_no", "dept_name"]),
             stack(t.titles, "titles", ["title"]),
             stack(t.salaries, "salaries", ["salary"])]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    lists = (rows.groupBy("emp_no").agg(*[F.sort_array(F.collect_set(n)).alias(n) for n in null])
             .where((F.size("depts") > 0) & (F.size("titles") > 0) & (F.size("salaries") > 0)))
    return distinct_people(t.employees).join(lists, "emp_no").select(*HISTORY_COLS)


def _latest_active(arr: str, day: Column, extra: Column | None = None) -> Column:
    def ok(e: Column) -> Column:
        cond = (e["from_date"] <= day) & (e["to_date"] >= day)
        return cond if extra is None else cond & extra(e)
    return F.array_max(F.filter(arr, ok))


def snapshot_from_history(history: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """The employee snapshot on ``as_of`` computed from nested histories, row by row.

    Works without any shuffle: every person's lists are filtered to the
    entries active on the date and the greatest entry (latest start, end,
    value) is taken.
    """
    day = date_lit(as_of)
    dept = _latest_active("depts", day)
    title = _latest_active("titles", day)
    pay = _latest_active("salaries", day, lambda e: e["salary"].isNotNull())
    mgr = _latest_active("managed", day)
    picked = history.where(F.col("hire_date") <= day).select(
        *PERSON_COLS, dept.alias("d"), title.alias("t"), pay.alias("s"), mgr.alias("m"))
    return (picked.where(F.col("d").isNotNull() & F.col("t").isNotNull() & F.col("s").isNotNull())
            .select(*PERSON_COLS, F.col("d.dept_no").alias("dept_no"), F.col("d.dept_name").alias("dept_name"),
                    F.col("t.title").alias("title"), F.col("s.salary").alias("salary"),
                    F.col("m.dept_no").alias("managed_dept_no"), F.col("m.dept_name").alias("managed_dept_name"),
                    day.alias("as_of"), F.col("d.from_date").alias("dept_from"), F.col("d.to_date").alias("dept_to"),
                    F.col("m.from_date").alias("managed_from"), F.col("m.to_date").alias("managed_to"),
                    F.col("t.from_date").alias("title_from"), F.col("t.to_date").alias("title_to"),
                    F.col("s.from_date").alias("salary_from"), F.col("s.to_date").alias("salary_to"))
            .select(*SNAPSHOT_COLS))


def blank_employee_ids(t: HrTables) -> DataFrame:
    """The history of the empty employee id, if any, with its distinct row counts.

    The id filter is applied to every table first, so it reaches the scans
    and the check reads almost nothing.
    """
    blank = F.col("emp_no") == ""
    only = t.replace(employees=t.employees.where(blank), dept_emp=t.dept_emp.where(blank),
                     dept_manager=t.dept_manager.where(blank), titles=t.titles.where(blank),
                     salaries=t.salaries.where(blank))
    hist = employee_history(only)
    return hist.select("emp_no", F.size("depts").cast("long").alias("n_depts"),
                       F.size("titles").cast("long").alias("n_titles"),
                       F.size("salaries").cast("long").alias("n_salaries"))


def write_history(history: DataFrame, out_dir: str) -> str:
    """Write the history table to ``<out_dir>/history``, replacing earlier output."""
    path = f"{out_dir.rstrip('/')}/history"
    history.write.mode("overwrite").parquet(path)
    return path


# DuckDB statement of the nested history.
EMPLOYEE_HISTORY_SQL = """
WITH people AS (SELECT DISTINCT emp_no, birth_date, first_name, last_name, gender, hire_date FROM employees),
d AS (SELECT emp_no, list(s ORDER BY s.from_date NULLS FIRST, s.to_date NULLS FIRST, s.dept_no, s.dept_name) AS depts FROM (
        SELECT DISTINCT e.emp_no, {'from_date': e.from_date, 'to_date': e.to_date, 'dept_no': e.dept_no,
               'dept_name': x.dept_name} AS s
        FROM dept_emp e JOIN departments x ON e.dept_no = x.dept_no) GROUP BY emp_no),
m AS (SELECT emp_no, list(s ORDER BY s.from_date, s.to_date, s.dept_no, s.dept_name) AS managed FROM (
        SELECT DISTINCT e.emp_no, {'from_date': e.from_date, 'to_date': e.to_date, 'dept_no': e.dept_no,
               'dept_name': x.dept_name} AS s
        FROM dept_manager e JOIN departments x ON e.dept_no = x.dept_no) GROUP BY emp_no),
t AS (SELECT emp_no, list(s ORDER BY s.from_date, s.to_date, s.title) AS titles FROM (
        SELECT DISTINCT emp_no, {'from_date': from_date, 'to_date': to_date, 'title': title} AS s FROM titles)
      GROUP BY emp_no),
s AS (SELECT emp_no, list(s ORDER BY s.from_date, s.to_date, s.salary NULLS FIRST) AS salaries FROM (
        SELECT DISTINCT emp_no, {'from_date': from_date, 'to_date': to_date, 'salary': salary} AS s FROM salaries)
      GROUP BY emp_no)
SELECT p.*, d.depts, coalesce(m.managed, []) AS managed, t.titles, s.salaries
FROM people p JOIN d USING (emp_no) JOIN t USING (emp_no) JOIN s USING (emp_no) LEFT JOIN m USING (emp_no)
"""
