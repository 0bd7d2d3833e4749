"""Careers as sequences of titles: waits for the first promotion, and the paths people take."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.temporal import date_lit
from workforce.operators.assignments import distinct_people
from workforce.session import stored
from workforce.sources.tables import HrTables


def plain_title(title: str | Column = "title") -> Column:
    """A title without case and outer white space."""
    return F.lower(F.regexp_replace(title, r"^\s+|\s+$", ""))


def time_to_promotion(employees: DataFrame, titles: DataFrame, census: str | _dt.date = "2026-12-31") -> DataFrame:
    """How many people of each gender still wait for their first other title after so many days.

    A wait begins with the first title and ends with the first later start of another one.
    People without one wait until their last title ends, or until ``census``; they
    count as at risk up to then. ``still_waiting`` is the Kaplan-Meier estimate.
    """
    census = date_lit(census)
    # One row per person, title and start day, however many rows there are.
    steps = (titles.where(F.col("from_date") <= census).groupBy("emp_no", plain_title().alias("title"), "from_date")
             .agg(F.max("to_date").alias("to_date")))
    in_order = Window.partitionBy("emp_no").orderBy("from_date", F.desc("to_date"), F.desc("title"))
    steps = steps.select("emp_no", "title", "from_date", "to_date", F.first("title").over(in_order).alias("first_title"),
                         F.first("from_date").over(in_order).alias("since"))
    other = (F.col("title") != F.col("first_title")) & (F.col("from_date") > F.col("since"))
    waits = steps.groupBy("emp_no").agg(F.min("since").alias("since"), F.min(F.when(other, F.col("from_date"))).alias("promoted"),
                                        F.max("to_date").alias("last"))
    until = F.coalesce("promoted", F.least("last", census))
    counts = (waits.join(distinct_people(employees).select("emp_no", "gender"), "emp_no")
              .groupBy("gender", F.datediff(until, "since").alias("wait_days"))
              .agg(F.count("*").alias("n"), F.count("promoted").alias("promoted")))
    # One row per gender and number of days.
    longer = Window.partitionBy("gender").orderBy(F.desc("wait_days"))
    shorter = Window.partitionBy("gender").orderBy("wait_days")
    return (counts.withColumn("at_risk", F.sum("n").over(longer)).where("promoted > 0")
            .withColumn("still_waiting", F.product(1 - F.col("promoted") / F.col("at_risk")).over(shorter))
            .select("gender", "wait_days", "at_risk", "promoted", "still_waiting"))


def retention_gap_by_dept(t: HrTables, census: str | _dt.date = "2026-12-31") -> DataFrame:
    """Per department, how many women left and how many would have if gender made no difference.

    A log-rank test: each departure is expected to be a woman's as often as women are among
    those who had served at least as long. ``z`` tells how far the count is from that, in standard
    deviations. A person counts for the department of the membership that ends last.
    """
    census = date_lit(census)
    last = (t.dept_emp.where((F.col("from_date") <= census) & F.col("to_date").isNotNull())
            .join(t.departments.select("dept_no"), "dept_no", "left_semi")
            .groupBy("emp_no").agg(F.max(F.struct("to_date", "from_date", "dept_no")).alias("row")))
    people = distinct_people(t.employees).where(F.col("gender").isin("F", "M")).join(last, "emp_no")
    left = F.col("row.to_date") < census
    people = people.select("row.dept_no", F.datediff(F.least("row.to_date", census), "hire_date").alias("service"),
                           (F.col("gender") == "F").alias("woman"), left.alias("left")).where("service >= 0")
    counts = people.groupBy("dept_no", "service").agg(
        F.count("*").alias("n"), F.count_if("woman").alias("women"), F.count_if("left").alias("left"),
        F.count_if(F.col("woman") & F.col("left")).alias("women_left"))
    # One row per department and number of days.
    longer = Window.partitionBy("dept_no").orderBy(F.desc("service"))
    share = F.sum("women").over(longer) / F.sum("n").over(longer)
    counts = counts.select("*", F.sum("n").over(longer).alias("at_risk"), share.alias("share"))
    expected = F.col("left") * F.col("share")
    spread = F.when(F.col("at_risk") > 1, expected * (1 - F.col("share")) * (F.col("at_risk") - F.col("left"))
                    / (F.col("at_risk") - 1)).otherwise(0.0)
    found = counts.groupBy("dept_no").agg(F.sum("women").alias("women"), F.sum("women_left").alias("women_left"),
                                          F.sum(expected).alias("expected_left"), F.sum(spread).alias("v"))
    z = F.when(F.col("v") > 0, (F.col("women_left") - F.col("expected_left")) / F.sqrt("v"))
    return found.join(t.departments, "dept_no").select("dept_no", "dept_name", "women", "women_left", "expected_left", z.alias("z"))


def career_paths(employees: DataFrame, titles: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Title sequences that at least ``min_share`` of all people with a title have gone through, in order.

    Equal careers are counted once, with the number of people. Paths grow by one
    title at a time: a path's next titles are looked for behind the place where each
    career completes it first, and only paths that enough people share grow on.
    """
    in_order = Window.partitionBy("emp_no").orderBy("from_date", "to_date", "title")
    steps = titles.select("emp_no", plain_title().alias("title"), "from_date", "to_date").distinct()
    steps = steps.withColumn("before", F.lag("title").over(in_order)).where("before is null or before <> title")
    careers = steps.groupBy("emp_no").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("from_date", "to_date", "title"))), lambda s: s["title"]).alias("career"))
    gender = distinct_people(employees).select("emp_no", "gender")
    careers = (careers.join(gender, "emp_no", "left").groupBy("career")
               .agg(F.count("*").alias("people"), F.count_if(F.col("gender") == "F").alias("women"),
                    F.count_if(F.col("gender") == "M").alias("men")))
    counts = ("people", "women", "men")
    careers = stored(careers, "careers")
    least = min_share * (careers.agg(F.sum("people")).first()[0] or 0)

    # Every career with the paths it has taken so far and the titles that are left behind each.
    taken = careers.select(F.array().cast("array<string>").alias("path"), F.col("career").alias("rest"), *counts)
    found = None
    while True:
        grown = taken.select("path", "rest", *counts, F.explode(F.array_distinct("rest")).alias("title")).select(
            F.concat("path", F.array("title")).alias("path"),
            F.expr("slice(rest, array_position(rest, title) + 1, size(rest))").alias("rest"), *counts)
        # Careers that go on alike behind a path are one from here on.
        grown = stored(grown.groupBy("path", "rest").agg(*[F.sum(c).alias(c) for c in counts]), "career-paths")
        common = stored(grown.groupBy("path").agg(*[F.sum(c).alias(c) for c in counts]).where(F.col("people") >= least),
                        "common-paths")
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            return found
        taken = grown.join(common.select("path"), "path", "left_semi")


# DuckDB statement of the waits for the first promotion, with the running product as a sum of logarithms.
TIME_TO_PROMOTION_SQL = """
WITH t AS (SELECT emp_no, lower(trim(title, ' ' || chr(9) || chr(10) || chr(13))) AS title, from_date, to_date
           FROM titles WHERE from_date <= DATE '2026-12-31'),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date, to_date DESC, title DESC) = 1),
w AS (SELECT f.emp_no, any_value(f.from_date) AS since, max(t.to_date) AS last,
             min(t.from_date) FILTER (t.from_date > f.from_date AND t.title <> f.title) AS promoted
      FROM f JOIN t ON f.emp_no = t.emp_no GROUP BY f.emp_no),
p AS (SELECT gender, promoted IS NOT NULL AS hit, coalesce(promoted, least(last, DATE '2026-12-31')) - since AS days
      FROM w JOIN (SELECT DISTINCT emp_no, gender FROM employees) e ON w.emp_no = e.emp_no),
c AS (SELECT gender, days, count(*) AS promoted FROM p WHERE hit GROUP BY ALL),
r AS (SELECT c.gender, c.days, c.promoted, (SELECT count(*) FROM p WHERE p.gender IS NOT DISTINCT FROM c.gender
             AND p.days >= c.days) AS at_risk FROM c)
SELECT gender, days, at_risk, promoted,
       CASE WHEN min(at_risk - promoted) OVER w = 0 THEN 0.0
            ELSE exp(sum(ln(greatest(1.0 - promoted / at_risk, 1e-300))) OVER w) END
FROM r WINDOW w AS (PARTITION BY gender ORDER BY days)
"""

# DuckDB statement of the log-rank test, counting those at risk anew for each departure day.
RETENTION_GAP_BY_DEPT_SQL = """
WITH m AS (SELECT emp_no, dept_no, to_date FROM dept_emp WHERE from_date <= DATE '2026-12-31' AND to_date IS NOT NULL
           AND dept_no IN (SELECT dept_no FROM departments)
           QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY to_date DESC, from_date DESC, dept_no DESC) = 1),
p AS (SELECT m.dept_no, CAST(gender = 'F' AS INT) AS woman, CAST(to_date < DATE '2026-12-31' AS INT) AS gone,
             least(to_date, DATE '2026-12-31') - hire_date AS s
      FROM m JOIN (SELECT DISTINCT emp_no, gender, hire_date FROM employees) e ON m.emp_no = e.emp_no
      WHERE gender IN ('M', 'F') AND least(to_date, DATE '2026-12-31') >= hire_date),
e AS (SELECT a.dept_no, a.s, a.d, count(*) AS n, avg(b.woman) AS p
      FROM (SELECT dept_no, s, count(*) AS d FROM p WHERE gone = 1 GROUP BY ALL) a
      JOIN p b ON a.dept_no = b.dept_no AND b.s >= a.s GROUP BY ALL),
x AS (SELECT dept_no, sum(d * p) AS expected, sum(CASE WHEN n > 1 THEN d * p * (1 - p) * (n - d) / (n - 1) ELSE 0 END) AS v
      FROM e GROUP BY dept_no),
c AS (SELECT dept_no, sum(woman) AS women, sum(woman * gone) AS women_left FROM p GROUP BY dept_no)
SELECT c.dept_no, dept_name, CAST(women AS BIGINT), CAST(women_left AS BIGINT), coalesce(expected, 0.0),
       CASE WHEN v > 0 THEN (women_left - expected) / sqrt(v) END
FROM c JOIN departments d ON c.dept_no = d.dept_no LEFT JOIN x ON c.dept_no = x.dept_no
"""
