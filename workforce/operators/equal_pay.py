"""Equal pay: what comparable colleagues earn, and a pay table that is safe to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.operators.careers import plain_title
from workforce.operators.snapshot import EMPLOYEE_SNAPSHOT_SQL
from workforce.session import stored


def pay_comparators(snapshot: DataFrame, days: int = 365) -> DataFrame:
    """Per person, the mean pay of the other gender with the same job, hired within ``days`` of them.

    People are counted per department, title and hire date first, so a window runs over at most
    one row per calendar day, however many people share a job, and no two people are paired.
    """
    people = (snapshot.where(F.col("gender").isin("M", "F"))
              .select("emp_no", "gender", "dept_no", "title", "salary", "hire_date", plain_title(F.col("title")).alias("job")))
    key = ["dept_no", "job", "hire_date"]
    is_m = F.col("gender") == "M"
    per_day = people.groupBy(*key).agg(
        F.count_if(is_m).alias("men"), F.count_if(~is_m).alias("women"),
        F.sum(F.when(is_m, F.col("salary")).otherwise(0)).alias("men_pay"),
        F.sum(F.when(is_m, 0).otherwise(F.col("salary"))).alias("women_pay"))
    near = Window.partitionBy("dept_no", "job").orderBy(F.unix_date("hire_date")).rangeBetween(-days, days)
    per_day = per_day.select(*key, *[F.sum(c).over(near).alias(c) for c in ("men", "women", "men_pay", "women_pay")])
    mean = F.col("pay") / F.col("comparators")
    return (people.join(per_day, key)
            .withColumn("comparators", F.when(is_m, F.col("women")).otherwise(F.col("men")))
            .withColumn("pay", F.when(is_m, F.col("women_pay")).otherwise(F.col("men_pay")))
            .where("comparators > 0")
            .select("emp_no", "gender", "dept_no", "title", "salary", "comparators", mean.alias("comparator_salary"),
                    F.when(F.col("pay") != 0, (mean - F.col("salary")) / mean).alias("gap")))


def publishable_pay_table(snapshot: DataFrame, min_people: int = 5) -> DataFrame:
    """Headcount and mean pay per department and title, with totals, without giving away small groups.

    Entries of fewer than ``min_people`` are withheld. A row or column of the table with exactly one withheld
    entry would give it away by subtraction, so its smallest published entry is withheld
    too, until no such line is left. The steps work on the table's entries, one per department and title.
    """
    cube = (snapshot.select("dept_no", plain_title(F.col("title")).alias("title"), "salary").cube("dept_no", "title")
            .agg(F.count("*").alias("people"), F.avg("salary").alias("mean_salary")))
    table = stored(cube.withColumn("withheld", F.col("people") < min_people), "pay-table")
    # The order in which a line gives up entries: fewest people, then least keys with totals last.
    rank = F.struct("people", F.col("dept_no").isNull().alias("d0"), "dept_no", F.col("title").isNull().alias("t0"), "title")
    while True:
        gives = F.lit(False)
        for line in ("dept_no", "title"):
            across = Window.partitionBy(line)
            smallest = F.min(F.when(~F.col("withheld"), rank)).over(across)
            gives = gives | ((F.count_if("withheld").over(across) == 1) & ~F.col("withheld") & rank.eqNullSafe(smallest))
        marked = stored(table.withColumn("gives", gives), "pay-table")
        table = marked.withColumn("withheld", F.col("withheld") | F.col("gives")).drop("gives")
        if marked.where("gives").isEmpty():
            break
    return table.select("dept_no", "title", "withheld",
                        *[F.when(~F.col("withheld"), F.col(c)).alias(c) for c in ("people", "mean_salary")])


# DuckDB statement of pay_comparators on DATE '{as_of}', pairing people.
PAY_COMPARATORS_SQL = EMPLOYEE_SNAPSHOT_SQL + """, p AS (SELECT *, lower(trim(title, ' ' || chr(9) || chr(10) || chr(13))) AS job FROM snapshot WHERE gender IN ('M', 'F')),
c AS (SELECT a.emp_no, a.gender, a.dept_no, a.title, a.salary, count(*) AS comparators, avg(b.salary) AS mean
      FROM p a JOIN p b ON a.gender <> b.gender AND a.dept_no = b.dept_no AND a.job = b.job
                        AND abs(a.hire_date - b.hire_date) <= 365 GROUP BY ALL)
SELECT *, CASE WHEN mean <> 0 THEN (mean - salary) / mean END FROM c
"""
