"""Company-wide pay reports: monthly cost and the yearly gender pay report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.partitioning import number_rows
from workforce.functions.temporal import date_lit
from workforce.operators.assignments import distinct_people
from workforce.operators.schedule import snapshot_on_days, year_end_days
from workforce.operators.timeline import scd2_employee_timeline
from workforce.sources.tables import HrTables


def payroll_cost_by_month(t: HrTables, first: str | _dt.date = "1990-01-01", last: str | _dt.date = "2026-12-31") -> DataFrame:
    """Days worked and their cost per month, home department and gender, between two dates.

    An employed day with a salary costs ``salary / 365`` and falls to that day's department.
    A stretch of constant department and pay is not split into days or months: it
    enters its first month and leaves after its last one as a whole, with the days that it
    misses in both taken off. Running totals over months give the rest.
    """
    runs = scd2_employee_timeline(t.replace(titles=t.titles.where(F.lit(False))))
    runs = (runs.where(F.col("salary").isNotNull())
            .join(distinct_people(t.employees).select("emp_no", "gender"), "emp_no")
            .select("dept_no", "gender", "salary", F.greatest("valid_from", date_lit(first)).alias("a"),
                    F.least("valid_to", date_lit(last)).alias("b")).where("a <= b"))
    nobody = F.lit(0)

    def event(month, people, missed):
        return F.struct(month.cast("date").alias("month"), people.alias("people"), (people * F.col("salary")).alias("rate"),
                        (-missed).alias("days"), (-missed * F.col("salary")).alias("amount"))

    events = F.array(event(F.trunc("a", "month"), F.lit(1), F.dayofmonth("a") - 1),
                     event(F.trunc("b", "month"), nobody, F.datediff(F.last_day("b"), "b")),
                     event(F.date_add(F.last_day("b"), 1), F.lit(-1), nobody))
    totals = (runs.select("dept_no", "gender", F.explode(events).alias("e")).groupBy("dept_no", "gender", "e.month")
              .agg(*[F.sum(f"e.{c}").alias(c) for c in ("people", "rate", "days", "amount")]))
    # One row per department, gender and month with a change: at most as many as the span has months.
    upto = Window.partitionBy("dept_no", "gender").orderBy("month")
    totals = totals.select(
        "dept_no", "gender", "month", "days", "amount", F.sum("people").over(upto).alias("people"),
        F.sum("rate").over(upto).alias("rate"),
        F.coalesce(F.add_months(F.lead("month").over(upto), -1), F.col("month")).alias("until"))
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    in_month = F.dayofmonth(F.last_day("each"))
    own = F.col("each") == F.col("month")
    days = F.col("people") * in_month + F.when(own, F.col("days")).otherwise(0)
    amount = F.col("rate") * in_month + F.when(own, F.col("amount")).otherwise(0)
    return (totals.withColumn("each", months).withColumn("person_days", days).withColumn("cost", amount / 365)
            .where("person_days > 0").join(t.departments.select("dept_no", "dept_name"), "dept_no")
            .select(F.col("each").alias("month"), "dept_no", "dept_name", "gender", "person_days", "cost"))


def gender_pay_report(t: HrTables, first_year: int = 1990, last_year: int = 2026) -> DataFrame:
    """Mean and median pay gap, and women's share of each quarter of the pay scale, at every year end.

    Only men and women in the snapshot count. Means, medians and nearly all ranks follow
    from the number of people per salary. A quarter may end among people with the same
    salary: those alone are put in order of their numbers.
    """
    people = (snapshot_on_days(t, year_end_days(first_year, last_year)).where(F.col("gender").isin("M", "F"))
              .select(F.year("as_of").alias("year"), "salary", "gender", "emp_no"))
    woman = F.col("gender") == "F"
    counts = people.groupBy("year", "salary").agg(F.count("*").alias("n"), F.count_if(woman).alias("women"))
    upto = Window.partitionBy("year").orderBy("salary")
    whole = Window.partitionBy("year")
    scale = counts.withColumn("men", F.col("n") - F.col("women"))
    scale = scale.select("*", *[F.sum(c).over(upto).alias(f"{c}_upto") for c in ("n", "women", "men")],
                         *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "women", "men")])

    def middle(who: str):
        """The salaries of the middle two, one of which may be the other, as their sum."""
        upto_, all_, own = F.col(f"{who}_upto"), F.col(f"{who}_all"), F.col(who)
        low, high = F.floor((all_ + 1) / 2), F.floor(all_ / 2) + 1
        holds = [((upto_ - own < rank) & (rank <= upto_)).cast("int") for rank in (low, high)]
        return F.sum(F.col("salary") * (holds[0] + holds[1]))

    yearly = scale.groupBy("year").agg(
        F.sum("men").alias("men"), F.sum("women").alias("women"),
        *[(F.sum(F.col("salary") * F.col(who)) / F.nullif(F.sum(who), F.lit(0))).alias(f"mean_{who}") for who in ("men", "women")],
        *[F.when(F.sum(who) > 0, middle(who) / 2).alias(f"median_{who}") for who in ("men", "women")])

    # Quarter q ends with rank floor(q * n / 4): find the salary of that rank and the women before it.
    cuts = scale.select("year", "salary", "n_all", (F.col("n_upto") - F.col("n")).alias("before"), "n_upto",
                        "women_upto", (F.col("women_upto") - F.col("women")).alias("women_before"),
                        F.explode(F.array(*[F.lit(q) for q in range(1, 5)])).alias("quarter"))
    cuts = cuts.withColumn("rank", F.floor(F.col("quarter") * F.col("n_all") / 4)).where("before < rank and rank <= n_upto")
    open_cuts = cuts.where("rank < n_upto").select("year", "salary", "quarter", (F.col("rank") - F.col("before")).alias("first"))
    tied = people.join(open_cuts.select("year", "salary").distinct(), ["year", "salary"], "left_semi")
    tied = (number_rows(tied, ["year", "salary"], ["emp_no"]).join(open_cuts, ["year", "salary"])
            .groupBy("year", "quarter").agg(F.count_if(woman & (F.col("place") < F.col("first"))).alias("tied_women")))
    upto_cut = cuts.join(tied, ["year", "quarter"], "left").select(
        "year", "quarter", "rank", F.when(F.col("rank") == F.col("n_upto"), F.col("women_upto")).otherwise(
            F.col("women_before") + F.coalesce("tied_women", F.lit(0))).alias("women"))
    ends = upto_cut.groupBy("year").agg(F.map_from_entries(F.collect_list(F.struct("quarter", F.struct("rank", "women")))).alias("m"))

    def end(q: int, field: str):
        return F.coalesce(F.col("m")[q][field], F.lit(0)) if q else F.lit(0)

    def share(q: int):
        size = end(q, "rank") - end(q - 1, "rank")
        return F.when(size > 0, (end(q, "women") - end(q - 1, "women")) / size).alias(f"women_q{q}")

    def gap(kind: str):
        men, women = F.col(f"{kind}_men"), F.col(f"{kind}_women")
        return F.when(men != 0, (men - women) / men).alias(f"{kind}_gap")

    return yearly.join(ends, "year").select("year", "men", "women", gap("mean"), gap("median"), *[share(q) for q in range(1, 5)])


# DuckDB statement of the monthly cost, from the dated runs in table `timeline`.
PAYROLL_COST_BY_MONTH_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS DATE) - 1 AS last
                FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(m)),
people AS (SELECT DISTINCT emp_no, gender FROM employees),
days AS (SELECT month, r.dept_no, gender, salary, least(last, valid_to) - greatest(month, valid_from) + 1 AS n
         FROM timeline r JOIN people USING (emp_no) JOIN months ON valid_from <= last AND valid_to >= month
         WHERE salary IS NOT NULL)
SELECT month, dept_no, dept_name, gender, CAST(sum(n) AS BIGINT), sum(n * salary) / 365
FROM days JOIN departments USING (dept_no) GROUP BY ALL
"""

# DuckDB statement of the yearly report, ranking everyone; table `snapshots` holds the snapshot of each year end.
GENDER_PAY_REPORT_SQL = """
WITH p AS (SELECT year(as_of) AS year, emp_no, gender, salary FROM snapshots WHERE gender IN ('M', 'F')),
r AS (SELECT *, ceil(4.0 * row_number() OVER (PARTITION BY year ORDER BY salary, emp_no)
             / count(*) OVER (PARTITION BY year)) AS q FROM p),
a AS (SELECT year, count(*) FILTER (gender = 'M') AS men, count(*) FILTER (gender = 'F') AS women,
             avg(salary) FILTER (gender = 'M') AS mean_m, avg(salary) FILTER (gender = 'F') AS mean_f,
             median(salary) FILTER (gender = 'M') AS median_m, median(salary) FILTER (gender = 'F') AS median_f,
             avg(CAST(gender = 'F' AS INT)) FILTER (q = 1) AS q1, avg(CAST(gender = 'F' AS INT)) FILTER (q = 2) AS q2,
             avg(CAST(gender = 'F' AS INT)) FILTER (q = 3) AS q3, avg(CAST(gender = 'F' AS INT)) FILTER (q = 4) AS q4
      FROM r GROUP BY year)
SELECT year, men, women, CASE WHEN mean_m <> 0 THEN (mean_m - mean_f) / mean_m END,
       CASE WHEN median_m <> 0 THEN (median_m - median_f) / median_m END, q1, q2, q3, q4 FROM a
"""
