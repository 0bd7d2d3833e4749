"""Pay analytics over an employee snapshot: gaps, ranks, percentiles and outliers.

Ranks and exact percentiles are computed from value counts: salaries are
first counted per group and amount (a partial aggregate), and the running
count runs over the distinct amounts of a group rather than over its people.
A department holding a third of all people therefore never has to be sorted
in one task; only its distinct amounts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _gap(group: list[str], snapshot: DataFrame) -> DataFrame:
    mf = snapshot.where(F.col("gender").isin("M", "F"))
    is_m, is_f = F.col("gender") == "M", F.col("gender") == "F"
    per = mf.groupBy(*group).agg(
        F.count_if(is_m).alias("n_m"), F.count_if(is_f).alias("n_f"),
        F.avg(F.when(is_m, F.col("salary"))).alias("avg_m"), F.avg(F.when(is_f, F.col("salary"))).alias("avg_f"))
    gap = F.when(F.col("avg_m") != 0, (F.col("avg_m") - F.col("avg_f")) / F.col("avg_m"))
    return per.select(*group, "n_m", "n_f", F.col("avg_m").cast("double"), F.col("avg_f").cast("double"),
                      gap.cast("double").alias("gap"))


def pay_gap_by_title(snapshot: DataFrame) -> DataFrame:
    """Mean pay of men and women per title and the relative gap ``(m - f) / m``."""
    return _gap(["title"], snapshot)


def pay_gap_by_dept(snapshot: DataFrame) -> DataFrame:
    """Mean pay of men and women per home department and the relative gap."""
    return _gap(["dept_no", "dept_name"], snapshot)


def value_counts(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group and distinct value: ``n_eq`` rows with it, ``n_below`` with a smaller one, ``n`` in the group."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n_eq"))
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    return counts.select(*group, value, "n_eq",
                         F.coalesce(F.sum("n_eq").over(running), F.lit(0)).alias("n_below"),
                         F.sum("n_eq").over(whole).alias("n"))


def _quantile_at(counts: DataFrame, group: list[str], value: str, p: float, name: str) -> DataFrame:
    """Value at 1-based rank ``ceil(p * n)`` of each group's ascending values."""
    rank = F.greatest(F.ceil(F.lit(p) * F.col("n")), F.lit(1))
    hit = (F.col("n_below") < rank) & (F.col("n_below") + F.col("n_eq") >= rank)
    return counts.where(hit).select(*group, F.col(value).alias(name))


def salary_percentiles_by_dept_gender(snapshot: DataFrame) -> DataFrame:
    """Exact median and 90th percentile salary (value at rank ``ceil(p n)``) per department and gender."""
    group = ["dept_no", "dept_name", "gender"]
    counts = value_counts(snapshot, group, "salary")
    people = counts.groupBy(*group).agg(F.first("n").alias("people"))
    # Null gender is a group of its own: join on null-safe equality.
    on = [F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}")) for g in group]
    p50 = _quantile_at(counts, group, "salary", 0.5, "p50").alias("b")
    p90 = _quantile_at(counts, group, "salary", 0.9, "p90").alias("b")
    out = people.alias("a").join(p50, on).select("a.*", "b.p50")
    out = out.alias("a").join(p90, on).select("a.*", "b.p90")
    return out.select(*group, F.col("people").cast("long"), "p50", "p90")


def salary_band_histogram(snapshot: DataFrame, width: int = 10000) -> DataFrame:
    """People per salary band (amount rounded down to a multiple of ``width``) and gender."""
    band = (F.floor(F.col("salary") / width) * width).cast("long")
    return snapshot.groupBy(band.alias("band"), "gender").agg(F.count(F.lit(1)).alias("people"))


def top_earners_by_dept(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-paid people of each home department (salary desc, then emp_no).

    ``row_number() <= k`` plans as a partial ``WindowGroupLimit``: each task
    keeps at most ``k`` rows per department before the shuffle.
    """
    w = Window.partitionBy("dept_no").orderBy(F.col("salary").desc(), F.col("emp_no").asc())
    return (snapshot.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dept_no", F.col("rank").cast("int"), "emp_no", "salary", "title", "gender"))


def pay_rank_within_dept(snapshot: DataFrame) -> DataFrame:
    """Share of the department's other people paid strictly less; 0 in a department of one."""
    counts = value_counts(snapshot, ["dept_no"], "salary")
    ranked = snapshot.select("emp_no", "dept_no", "salary").join(counts, ["dept_no", "salary"])
    pct = F.when(F.col("n") > 1, F.col("n_below") / (F.col("n") - 1)).otherwise(F.lit(0.0))
    return ranked.select("emp_no", "dept_no", "salary", pct.cast("double").alias("pct_rank"))


def salary_outliers(snapshot: DataFrame, min_people: int = 5, z_limit: float = 3.0) -> DataFrame:
    """People more than ``z_limit`` population standard deviations from their department-title mean."""
    stats = (snapshot.groupBy("dept_no", "title")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("salary").alias("mean"),
                  F.stddev_pop("salary").alias("std"))
             .where((F.col("n") >= min_people) & (F.col("std") > 0)))
    z = (F.col("salary") - F.col("mean")) / F.col("std")
    return (snapshot.select("emp_no", "dept_no", "title", "salary").join(stats, ["dept_no", "title"])
            .select("emp_no", "dept_no", "title", "salary", F.col("mean").cast("double"),
                    F.col("std").cast("double"), z.cast("double").alias("z"))
            .where(F.abs(F.col("z")) > z_limit))


def title_mix_by_gender(snapshot: DataFrame) -> DataFrame:
    """People per exact title text and gender."""
    return snapshot.groupBy("title", "gender").agg(F.count(F.lit(1)).alias("people"))


def manager_span_of_control(snapshot: DataFrame) -> DataFrame:
    """Each snapshot manager with the headcount of the department they manage (0 if none)."""
    heads = snapshot.groupBy(F.col("dept_no").alias("managed_dept_no")).agg(F.count(F.lit(1)).alias("headcount"))
    managers = snapshot.where(F.col("managed_dept_no").isNotNull()).select("emp_no", "managed_dept_no")
    return (managers.join(heads, "managed_dept_no", "left")
            .select("emp_no", "managed_dept_no", F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount")))


def approx_salary_quantiles(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per department with an exact headcount.

    ``percentile_approx`` keeps a bounded-size summary per group and task and
    merges them, with rank error about ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (snapshot.groupBy("dept_no").agg(F.count(F.lit(1)).alias("people"), q.alias("q"))
            .select("dept_no", "people", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def _on_snapshot(select: str) -> str:
    from workforce.operators.snapshot import EMPLOYEE_SNAPSHOT_SQL
    return EMPLOYEE_SNAPSHOT_SQL + select


# DuckDB statements of the pay queries on DATE '{as_of}'.
PAY_GAP_BY_TITLE_SQL = _on_snapshot("""
, g AS (SELECT title, count(*) FILTER (WHERE gender = 'M') AS n_m, count(*) FILTER (WHERE gender = 'F') AS n_f,
        avg(salary) FILTER (WHERE gender = 'M') AS avg_m, avg(salary) FILTER (WHERE gender = 'F') AS avg_f
        FROM snapshot WHERE gender IN ('M', 'F') GROUP BY title)
SELECT *, CASE WHEN avg_m <> 0 THEN (avg_m - avg_f) / avg_m END FROM g
""")
PAY_GAP_BY_DEPT_SQL = _on_snapshot("""
, g AS (SELECT dept_no, dept_name, count(*) FILTER (WHERE gender = 'M') AS n_m,
        count(*) FILTER (WHERE gender = 'F') AS n_f,
        avg(salary) FILTER (WHERE gender = 'M') AS avg_m, avg(salary) FILTER (WHERE gender = 'F') AS avg_f
        FROM snapshot WHERE gender IN ('M', 'F') GROUP BY ALL)
SELECT *, CASE WHEN avg_m <> 0 THEN (avg_m - avg_f) / avg_m END FROM g
""")
SALARY_PERCENTILES_BY_DEPT_GENDER_SQL = _on_snapshot("""
SELECT dept_no, dept_name, gender, count(*), quantile_disc(salary, 0.5), quantile_disc(salary, 0.9)
FROM snapshot GROUP BY ALL
""")
SALARY_BAND_HISTOGRAM_SQL = _on_snapshot("""
SELECT CAST(floor(salary / 10000) * 10000 AS BIGINT), gender, count(*) FROM snapshot GROUP BY ALL
""")
TOP_EARNERS_BY_DEPT_SQL = _on_snapshot("""
SELECT dept_no, CAST(row_number() OVER (PARTITION BY dept_no ORDER BY salary DESC, emp_no) AS INT) AS rank,
       emp_no, salary, title, gender
FROM snapshot QUALIFY rank <= 10
""")
PAY_RANK_WITHIN_DEPT_SQL = _on_snapshot("""
SELECT emp_no, dept_no, salary, CASE WHEN count(*) OVER w > 1
       THEN (rank() OVER (w ORDER BY salary) - 1) / (count(*) OVER w - 1) ELSE 0.0 END
FROM snapshot WINDOW w AS (PARTITION BY dept_no)
""")
SALARY_OUTLIERS_SQL = _on_snapshot("""
, g AS (SELECT dept_no, title, count(*) AS n, avg(salary) AS mean, stddev_pop(salary) AS std
        FROM snapshot GROUP BY ALL HAVING count(*) >= 5 AND stddev_pop(salary) > 0)
SELECT s.emp_no, s.dept_no, s.title, s.salary, g.mean, g.std, (s.salary - g.mean) / g.std AS z
FROM snapshot s JOIN g ON s.dept_no = g.dept_no AND s.title = g.title WHERE abs((s.salary - g.mean) / g.std) > 3
""")
TITLE_MIX_BY_GENDER_SQL = _on_snapshot("SELECT title, gender, count(*) FROM snapshot GROUP BY ALL")
MANAGER_SPAN_OF_CONTROL_SQL = _on_snapshot("""
SELECT m.emp_no, m.managed_dept_no, coalesce(h.n, 0)
FROM snapshot m LEFT JOIN (SELECT dept_no, count(*) AS n FROM snapshot GROUP BY dept_no) h
  ON h.dept_no = m.managed_dept_no
WHERE m.managed_dept_no IS NOT NULL
""")
TENURE_BY_DEPT_GENDER_SQL = _on_snapshot("""
SELECT dept_no, dept_name, gender, count(*), avg(as_of - hire_date) FROM snapshot GROUP BY ALL
""")
HEADCOUNT_BY_AGE_BAND_SQL = _on_snapshot("""
SELECT CAST(floor((year(as_of) - year(birth_date) - CASE WHEN month(as_of) < month(birth_date)
       OR (month(as_of) = month(birth_date) AND day(as_of) < day(birth_date)) THEN 1 ELSE 0 END) / 10) * 10 AS INT),
       gender, count(*) FROM snapshot GROUP BY ALL
""")
