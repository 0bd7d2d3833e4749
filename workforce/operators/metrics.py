"""Headcount and salary metrics over an employee snapshot.

All metrics are one grouped aggregation over the snapshot, so Spark computes
partial aggregates in every task and shuffles only one row per group and task.
Null gender is a group of its own. Means are whole numbers truncated toward
zero (``sum div count``) and maxima never drop below zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COHORT_KEY = ["dept_no", "dept_name", "gender"]
DEPT_KEY = ["dept_no", "dept_name"]


def cohort_stats(snapshot: DataFrame) -> DataFrame:
    """Count, salary sum and salary maximum per department and gender.

    Department-level figures below are rolled up from these few rows rather
    than from the snapshot again, so a job computing several of them
    aggregates the snapshot once and reuses that shuffle.
    """
    return snapshot.groupBy(*COHORT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("salary").alias("s"), F.max("salary").alias("mx"))


def dept_gender_metrics(snapshot: DataFrame) -> DataFrame:
    """Headcount, truncated mean and top salary per department and gender."""
    return snapshot.groupBy(*COHORT_KEY).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.expr("sum(salary) div count(1)").alias("avg_salary"),
        F.greatest(F.max("salary"), F.lit(0).cast("long")).alias("max_salary"))


def headcount_by_dept_gender(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(*COHORT_KEY).agg(F.count(F.lit(1)).alias("headcount"))


def avg_salary_by_dept_gender(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(*COHORT_KEY).agg(F.expr("sum(salary) div count(1)").alias("avg_salary"))


def max_salary_by_dept_gender(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(*COHORT_KEY).agg(
        F.greatest(F.max("salary"), F.lit(0).cast("long")).alias("max_salary"))


def headcount_by_gender(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("gender").agg(F.count(F.lit(1)).alias("headcount"))


def headcount_total(snapshot: DataFrame) -> DataFrame:
    """Exactly one row, zeros included: a global aggregate always yields a row."""
    def n_of(g: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("gender") == g, F.col("n")).otherwise(0)), F.lit(0)).cast("long")
    return cohort_stats(snapshot).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
                                      n_of("M").alias("m"), n_of("F").alias("f"))


def headcount_by_dept(snapshot: DataFrame) -> DataFrame:
    """Department total (null gender included) with the M, F and U counts."""
    def n_of(g: str) -> Column:
        return F.sum(F.when(F.col("gender") == g, F.col("n")).otherwise(0))
    return cohort_stats(snapshot).groupBy(*DEPT_KEY).agg(
        F.sum("n").alias("headcount"), n_of("M").alias("m"), n_of("F").alias("f"), n_of("U").alias("u"))


def avg_salary_by_dept(snapshot: DataFrame) -> DataFrame:
    """The report's department mean, the plain mean and the M and F means.

    ``avg_salary`` re-weights the truncated M and F means by their headcounts
    and divides by the headcount of all genders, so U and null people lower
    it; ``avg_salary_all`` is the plain truncated mean over everyone.
    """
    is_m, is_f = F.col("gender") == "M", F.col("gender") == "F"
    per = cohort_stats(snapshot).groupBy(*DEPT_KEY).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"),
        F.sum(F.when(is_m, F.col("n")).otherwise(0)).alias("n_m"), F.sum(F.when(is_m, F.col("s"))).alias("s_m"),
        F.sum(F.when(is_f, F.col("n")).otherwise(0)).alias("n_f"), F.sum(F.when(is_f, F.col("s"))).alias("s_f"))
    avg_m = F.when(F.col("n_m") > 0, F.expr("s_m div n_m"))
    avg_f = F.when(F.col("n_f") > 0, F.expr("s_f div n_f"))
    weighted = (F.coalesce(avg_m, F.lit(0)) * F.col("n_m") + F.coalesce(avg_f, F.lit(0)) * F.col("n_f"))
    return per.select(
        *DEPT_KEY, weighted.alias("_w"), "n", "s", avg_m.alias("avg_m"), avg_f.alias("avg_f")).select(
        *DEPT_KEY, F.expr("_w div n").alias("avg_salary"), F.expr("s div n").alias("avg_salary_all"),
        "avg_m", "avg_f")


def max_salary_by_dept(snapshot: DataFrame) -> DataFrame:
    return cohort_stats(snapshot).groupBy(*DEPT_KEY).agg(
        F.greatest(F.max("mx"), F.lit(0).cast("long")).alias("max_salary"))


def gender_rank(col: Column) -> Column:
    """Report order of genders: M, F, U, any other value, null last."""
    return (F.when(col == "M", 0).when(col == "F", 1).when(col == "U", 2)
            .when(col.isNotNull(), 3).otherwise(4))


def headcount_sorted(snapshot: DataFrame) -> DataFrame:
    """Headcount per department and gender with ``pos``, its report position.

    The window runs over the aggregated rows (departments x genders), not
    over people, so the single ordered partition stays small.
    """
    counts = headcount_by_dept_gender(snapshot)
    w = Window.orderBy("dept_name", "dept_no", gender_rank(F.col("gender")), "gender")
    return counts.select(F.row_number().over(w).cast("long").alias("pos"), "dept_no", "dept_name", "gender",
                         "headcount")


def cohort_members(snapshot: DataFrame) -> DataFrame:
    """One row per snapshot person with the cohort key (department and gender)."""
    return snapshot.select("dept_no", "dept_name", "gender", "emp_no", "first_name", "last_name",
                           "title", "salary")


def managers_by_dept(snapshot: DataFrame) -> DataFrame:
    """Active managers of each managed department, sorted by ``emp_no``.

    The list holds the managers of one department on one date, a handful of
    people, so collecting it per department is bounded.
    """
    mgr = F.struct("emp_no", "first_name", "last_name", "gender")
    return (snapshot.where(F.col("managed_dept_no").isNotNull())
            .groupBy("managed_dept_no", "managed_dept_name")
            .agg(F.sort_array(F.collect_list(mgr)).alias("managers")))


# DuckDB statements of the metrics on DATE '{as_of}', built on the snapshot statement.
def _on_snapshot(select: str) -> str:
    from workforce.operators.snapshot import EMPLOYEE_SNAPSHOT_SQL
    return EMPLOYEE_SNAPSHOT_SQL + select


DEPT_GENDER_METRICS_SQL = _on_snapshot("""
SELECT dept_no, dept_name, gender, count(*) AS headcount, CAST(sum(salary) // count(*) AS BIGINT) AS avg_salary,
       greatest(max(salary), 0) AS max_salary
FROM snapshot GROUP BY dept_no, dept_name, gender
""")
HEADCOUNT_BY_DEPT_GENDER_SQL = _on_snapshot(
    "SELECT dept_no, dept_name, gender, count(*) AS headcount FROM snapshot GROUP BY ALL")
AVG_SALARY_BY_DEPT_GENDER_SQL = _on_snapshot(
    "SELECT dept_no, dept_name, gender, CAST(sum(salary) // count(*) AS BIGINT) FROM snapshot GROUP BY ALL")
MAX_SALARY_BY_DEPT_GENDER_SQL = _on_snapshot(
    "SELECT dept_no, dept_name, gender, greatest(max(salary), 0) FROM snapshot GROUP BY ALL")
HEADCOUNT_BY_GENDER_SQL = _on_snapshot("SELECT gender, count(*) FROM snapshot GROUP BY ALL")
HEADCOUNT_TOTAL_SQL = _on_snapshot(
    "SELECT count(*), count(*) FILTER (WHERE gender = 'M'), count(*) FILTER (WHERE gender = 'F') FROM snapshot")
HEADCOUNT_BY_DEPT_SQL = _on_snapshot("""
SELECT dept_no, dept_name, count(*), count(*) FILTER (WHERE gender = 'M'), count(*) FILTER (WHERE gender = 'F'),
       count(*) FILTER (WHERE gender = 'U')
FROM snapshot GROUP BY ALL
""")
AVG_SALARY_BY_DEPT_SQL = _on_snapshot("""
, g AS (
  SELECT dept_no, dept_name, count(*) AS n, sum(salary) AS s,
         count(*) FILTER (WHERE gender = 'M') AS n_m, sum(salary) FILTER (WHERE gender = 'M') AS s_m,
         count(*) FILTER (WHERE gender = 'F') AS n_f, sum(salary) FILTER (WHERE gender = 'F') AS s_f
  FROM snapshot GROUP BY ALL
), a AS (
  SELECT *, CASE WHEN n_m > 0 THEN CAST(s_m // n_m AS BIGINT) END AS avg_m,
            CASE WHEN n_f > 0 THEN CAST(s_f // n_f AS BIGINT) END AS avg_f FROM g
)
SELECT dept_no, dept_name, CAST((coalesce(avg_m, 0) * n_m + coalesce(avg_f, 0) * n_f) // n AS BIGINT),
       CAST(s // n AS BIGINT), avg_m, avg_f
FROM a
""")
MAX_SALARY_BY_DEPT_SQL = _on_snapshot(
    "SELECT dept_no, dept_name, greatest(max(salary), 0) FROM snapshot GROUP BY ALL")
HEADCOUNT_SORTED_SQL = _on_snapshot("""
SELECT row_number() OVER (ORDER BY dept_name, dept_no,
         CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 WHEN 'U' THEN 2 ELSE (CASE WHEN gender IS NULL THEN 4 ELSE 3 END) END,
         gender) AS pos, dept_no, dept_name, gender, headcount
FROM (SELECT dept_no, dept_name, gender, count(*) AS headcount FROM snapshot GROUP BY ALL)
""")
COHORT_MEMBERS_SQL = _on_snapshot(
    "SELECT dept_no, dept_name, gender, emp_no, first_name, last_name, title, salary FROM snapshot")
