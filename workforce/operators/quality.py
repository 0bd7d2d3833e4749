"""Data checks: overlapping intervals, uncovered employment, orphans, duplicates.

Interval checks never pair rows with each other. They turn rows into start
and end events, count the events per person and day (a partial aggregate),
and sweep each person's days in order. A person's day list is bounded by the
calendar, so a key holding a third of all rows still yields a short sweep.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from workforce.functions.partitioning import partitions_for
from workforce.functions.temporal import date_lit
from workforce.operators.assignments import dept_assignments
from workforce.sources.tables import HrTables


def overlap_pairs(rows: DataFrame, keys: tuple[str, ...] = ("emp_no",)) -> DataFrame:
    """Per key (by default ``emp_no``), the number of unordered row pairs whose intervals overlap.

    Two rows overlap when the later start is strictly before the earlier end,
    so sharing one boundary day is not an overlap and a one-day row overlaps
    nothing. For the starts on day ``D``: each pairs with every earlier-started
    row not yet ended by ``D``, and with the other rows starting on ``D``.
    """
    keys = list(keys)
    live = rows.where(F.col("from_date") < F.col("to_date"))
    starts = live.groupBy(*keys, F.col("from_date").alias("day")).agg(F.count(F.lit(1)).alias("s"))
    ends = live.groupBy(*keys, F.col("to_date").alias("day")).agg(F.count(F.lit(1)).alias("e"))
    ev = starts.join(ends, [*keys, "day"], "full").fillna(0, ["s", "e"])
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.select(*keys, "s", (F.sum("s").over(w) - F.col("s")).alias("started_before"),
                   F.sum("e").over(w).alias("ended_by"))
    pairs = F.col("s") * (F.col("started_before") - F.col("ended_by")) + F.shiftright(F.col("s") * (F.col("s") - 1), 1)
    return (ev.groupBy(*keys).agg(F.sum(pairs).cast("long").alias("pairs"))
            .where(F.col("pairs") > 0))


def overlapping_intervals(t: HrTables) -> DataFrame:
    """Overlapping row pairs per person in ``dept_emp``, ``titles`` and ``salaries``.

    The three tables' distinct intervals are stacked under their table name
    and swept together, keyed by (table, person).
    """
    parts = []
    for name, df in (("dept_emp", t.dept_emp), ("titles", t.titles), ("salaries", t.salaries)):
        rows = df.distinct().where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull())
        parts.append(rows.select(F.lit(name).alias("table_name"), "emp_no", "from_date", "to_date"))
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return overlap_pairs(stacked, ("table_name", "emp_no")).select("table_name", "emp_no", "pairs")


def salary_coverage_gaps(t: HrTables, until: str | _dt.date = "2026-12-31") -> DataFrame:
    """Maximal runs of employed days (up to ``until``) not covered by a salary row.

    Employment comes from memberships of known departments, coverage from
    salary rows with an amount; only people with at least one such salary
    row are checked. Each interval adds +1 on its first day and -1 on the
    day after its last; running sums over a person's event days give, for
    every stretch between events, whether they are employed and covered.
    """
    cap = date_lit(until)
    emp = (dept_assignments(t.dept_emp, t.departments).where(F.col("to_date").isNotNull())
           .select("emp_no", "from_date", F.least("to_date", cap).alias("to_date"))
           .where(F.col("from_date") <= F.col("to_date")))
    cov = (t.salaries.where(F.col("salary").isNotNull())
           .select("emp_no", "from_date", F.least("to_date", cap).alias("to_date"))
           .where(F.col("from_date") <= F.col("to_date")))

    def deltas(df: DataFrame, employed: int, covered: int) -> DataFrame:
        return df.select("emp_no", F.explode(F.array(
            F.struct(F.col("from_date").alias("day"), F.lit(employed).alias("de"), F.lit(covered).alias("dc")),
            F.struct(F.date_add("to_date", 1).alias("day"), F.lit(-employed).alias("de"),
                     F.lit(-covered).alias("dc")))).alias("ev")).select("emp_no", "ev.*")

    stacked = deltas(emp, 1, 0).unionByName(deltas(cov, 0, 1))
    ev = stacked.groupBy("emp_no", "day").agg(F.sum("de").alias("de"), F.sum("dc").alias("dc"),
                                             F.max(F.col("dc") != 0).alias("has_pay"))
    ev = ev.repartition(partitions_for(t.salaries, t.dept_emp), "emp_no")
    # All windows share one order, so each person's days are sorted once.
    by_day = Window.partitionBy("emp_no").orderBy("day")
    run = by_day.rowsBetween(Window.unboundedPreceding, 0)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seg = ev.select("emp_no", F.col("day").alias("seg_from"), F.max("has_pay").over(whole).alias("paid"),
                    F.date_sub(F.lead("day").over(by_day), 1).alias("seg_to"),
                    ((F.sum("de").over(run) > 0) & (F.sum("dc").over(run) <= 0)).alias("gap"))
    # Only people with a salary row are checked.
    seg = seg.where(F.col("paid") & F.col("seg_to").isNotNull())
    # Consecutive gap stretches touch, so merge runs of them.
    by_seg = Window.partitionBy("emp_no").orderBy("seg_from")
    seg = seg.withColumn("start", F.col("gap") & ~F.coalesce(F.lag("gap").over(by_seg), F.lit(False)))
    seg = seg.where("gap").withColumn("run_id", F.sum(F.col("start").cast("int")).over(
        by_seg.rowsBetween(Window.unboundedPreceding, 0)))
    return (seg.groupBy("emp_no", "run_id").agg(F.min("seg_from").alias("gap_from"), F.max("seg_to").alias("gap_to"))
            .select("emp_no", "gap_from", "gap_to",
                    (F.datediff("gap_to", "gap_from") + 1).cast("long").alias("days")))


def orphan_references(t: HrTables) -> DataFrame:
    """Ids used in fact tables but missing from their dimension, with the rows carrying them.

    All six (table, column) references are stacked, counted per value with
    map-side combine, and checked with one anti-join against the stacked
    dimension ids.
    """
    uses = [("dept_emp", t.dept_emp, "emp_no"), ("dept_manager", t.dept_manager, "emp_no"),
            ("titles", t.titles, "emp_no"), ("salaries", t.salaries, "emp_no"),
            ("dept_emp", t.dept_emp, "dept_no"), ("dept_manager", t.dept_manager, "dept_no")]
    stacked = None
    for table, fact, col in uses:
        part = fact.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    known = (t.employees.select(F.lit("emp_no").alias("column_name"), F.col("emp_no").alias("value"))
             .unionByName(t.departments.select(F.lit("dept_no").alias("column_name"), F.col("dept_no").alias("value")))
             .distinct())
    counts = stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.join(known, ["column_name", "value"], "left_anti")
            .select("table_name", "column_name", "value", "rows"))


def duplicate_rows(t: HrTables) -> DataFrame:
    """Per table: total, distinct, extra (total minus distinct) and repeated distinct rows."""
    out = None
    for name in ("employees", "departments", "dept_emp", "dept_manager", "titles", "salaries"):
        df = getattr(t, name)
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        part = counts.agg(F.sum("c").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                          F.count_if(F.col("c") > 1).alias("repeated_values")).select(
            F.lit(name).alias("table_name"), F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
            F.col("distinct_rows").cast("long"),
            (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("extra_rows"),
            F.col("repeated_values").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def normal_name(text: str | None) -> str | None:
    """NFC, case-folded, trimmed, inner white space collapsed to one space."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold())
    return " ".join(folded.split())


def normal_name_udf():
    """Vectorised :func:`normal_name` as a pandas UDF; Spark SQL has no Unicode normalisation.

    The function is built inside this factory so that it is shipped to the
    Python workers by value and does not need this package installed there.
    """
    def normalise(names):
        import unicodedata as ud

        def one(text):
            if text is None:
                return None
            return " ".join(ud.normalize("NFC", ud.normalize("NFC", text).casefold()).split())
        return names.map(one)

    return F.pandas_udf(normalise, StringType())


def person_duplicates(employees: DataFrame) -> DataFrame:
    """Pairs of distinct ids with the same normalised names and the same known birth date.

    The normalised key is an equi-join key, so only people sharing it meet.
    """
    norm = normal_name_udf()
    keyed = (employees.where(F.col("birth_date").isNotNull())
             .select("emp_no", "first_name", "last_name", "birth_date").distinct()
             .select("emp_no", "birth_date", norm("first_name").alias("nf"),
                     norm("last_name").alias("nl"))
             .distinct())
    a, b = keyed.alias("a"), keyed.alias("b")
    on = ((F.col("a.nf") == F.col("b.nf")) & (F.col("a.nl") == F.col("b.nl"))
          & (F.col("a.birth_date") == F.col("b.birth_date")) & (F.col("a.emp_no") < F.col("b.emp_no")))
    return a.join(b, on).select(F.col("a.emp_no").alias("emp_no_a"), F.col("b.emp_no").alias("emp_no_b")).distinct()


# DuckDB statements of the checks.
ORPHAN_REFERENCES_SQL = """
SELECT 'dept_emp', 'emp_no', emp_no, count(*) FROM dept_emp WHERE emp_no NOT IN (SELECT emp_no FROM employees) GROUP BY ALL
UNION ALL SELECT 'dept_manager', 'emp_no', emp_no, count(*) FROM dept_manager
  WHERE emp_no NOT IN (SELECT emp_no FROM employees) GROUP BY ALL
UNION ALL SELECT 'titles', 'emp_no', emp_no, count(*) FROM titles WHERE emp_no NOT IN (SELECT emp_no FROM employees) GROUP BY ALL
UNION ALL SELECT 'salaries', 'emp_no', emp_no, count(*) FROM salaries
  WHERE emp_no NOT IN (SELECT emp_no FROM employees) GROUP BY ALL
UNION ALL SELECT 'dept_emp', 'dept_no', dept_no, count(*) FROM dept_emp
  WHERE dept_no NOT IN (SELECT dept_no FROM departments) GROUP BY ALL
UNION ALL SELECT 'dept_manager', 'dept_no', dept_no, count(*) FROM dept_manager
  WHERE dept_no NOT IN (SELECT dept_no FROM departments) GROUP BY ALL
"""

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}', sum(c), count(*), sum(c) - count(*), count(*) FILTER (WHERE c > 1) "
    f"FROM (SELECT count(*) AS c FROM {t} GROUP BY ALL)"
    .replace("GROUP BY ALL", f"GROUP BY {cols}")
    for t, cols in (("employees", "emp_no, birth_date, first_name, last_name, gender, hire_date"),
                    ("departments", "dept_no, dept_name"), ("dept_emp", "emp_no, dept_no, from_date, to_date"),
                    ("dept_manager", "emp_no, dept_no, from_date, to_date"),
                    ("titles", "emp_no, title, from_date, to_date"),
                    ("salaries", "emp_no, salary, from_date, to_date")))

OVERLAPPING_INTERVALS_SQL = " UNION ALL ".join(f"""
SELECT '{t}', a.emp_no, count(*) FROM
  (SELECT *, row_number() OVER (ORDER BY {cols}) AS rid FROM (SELECT DISTINCT {cols} FROM {t}
   WHERE from_date IS NOT NULL AND to_date IS NOT NULL)) a
JOIN
  (SELECT *, row_number() OVER (ORDER BY {cols}) AS rid FROM (SELECT DISTINCT {cols} FROM {t}
   WHERE from_date IS NOT NULL AND to_date IS NOT NULL)) b
  ON a.emp_no = b.emp_no AND a.rid < b.rid
WHERE greatest(a.from_date, b.from_date) < least(a.to_date, b.to_date) GROUP BY ALL""" for t, cols in
    (("dept_emp", "emp_no, dept_no, from_date, to_date"), ("titles", "emp_no, title, from_date, to_date"),
     ("salaries", "emp_no, salary, from_date, to_date")))
