"""The fixed-width text report, one DataFrame row per line.

Sections: 0 the header block with the date and the number employed, then
1 managers, 2 headcount, 3 average salary and 4 maximum salary, one line per
department ordered by name and then id. Every section is computed from the
snapshot by a grouped aggregate; the lines are small (one per department), so
numbering them with a window over each section is cheap.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.functions.temporal import date_lit
from workforce.functions.text import NAME_WIDTH, pad_name, thousands
from workforce.operators.metrics import avg_salary_by_dept, headcount_by_dept, headcount_total, \
    managers_by_dept, max_salary_by_dept

SECTION_HEADINGS = {1: "Manager(s):", 2: "# Employed:", 3: "Avg Salary:", 4: "Max Salary:"}


def report_summary(snapshot: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """The date line and the number-employed line (``line_no`` 1 and 2)."""
    totals = headcount_total(snapshot)
    date_line = F.format_string("Report as of: '%s'", F.date_format(date_lit(as_of), "MM/dd/yyyy"))
    count_line = F.format_string("--- Number employed: %s (%s - M, %s - F)", thousands(F.col("total")),
                                 thousands(F.col("m")), thousands(F.col("f")))
    lines = F.array(F.struct(F.lit(1).alias("line_no"), date_line.alias("line")),
                    F.struct(F.lit(2).alias("line_no"), count_line.alias("line")))
    return totals.select(F.inline(lines))


def report_managers(snapshot: DataFrame) -> DataFrame:
    """Per managed department: its name, then ``Last, First(G)`` per manager, joined by ``; ``."""
    per = managers_by_dept(snapshot)
    names = F.transform("managers", lambda m: F.concat(
        m["last_name"], F.lit(", "), m["first_name"], F.lit("("), F.coalesce(m["gender"], F.lit("")), F.lit(")")))
    return per.select(F.col("managed_dept_no").alias("dept_no"),
                      F.col("managed_dept_name").alias("dept_name"),
                      F.concat(pad_name(F.col("managed_dept_name")), F.array_join(names, "; ")).alias("line"))


def report_headcount(snapshot: DataFrame) -> DataFrame:
    """Per department: total, then ``n - G`` for each of M, F, U present."""
    per = headcount_by_dept(snapshot)
    parts = [F.when(F.col(g.lower()) > 0, F.format_string("%s - %s", thousands(F.col(g.lower())), F.lit(g)))
             for g in ("M", "F", "U")]
    line = F.concat(pad_name(F.col("dept_name")), thousands(F.col("headcount")), F.lit(" ("),
                    F.concat_ws(", ", *parts), F.lit(")"))
    return per.select("dept_no", "dept_name", line.alias("line"))


def report_avg_salary(snapshot: DataFrame) -> DataFrame:
    """Per department: ``$avg ($aM - M, $aF - F)``; an absent gender shows ``$0``."""
    per = avg_salary_by_dept(snapshot)
    line = F.concat(pad_name(F.col("dept_name")), F.lit("$"), thousands(F.col("avg_salary")), F.lit(" ($"),
                    thousands(F.coalesce(F.col("avg_m"), F.lit(0))), F.lit(" - M, $"),
                    thousands(F.coalesce(F.col("avg_f"), F.lit(0))), F.lit(" - F)"))
    return per.select("dept_no", "dept_name", line.alias("line"))


def report_max_salary(snapshot: DataFrame) -> DataFrame:
    """Per department: the highest salary as plain digits."""
    per = max_salary_by_dept(snapshot)
    return per.select("dept_no", "dept_name",
                      F.concat(pad_name(F.col("dept_name")), F.col("max_salary").cast("string")).alias("line"))


def _fixed(section: int, part: int, lines: list[str]) -> list[tuple[int, int, int, str]]:
    return [(section, part, i, text) for i, text in enumerate(lines)]


def report_lines(snapshot: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """The whole report as ``(section, line_no, line)``; headings appear over empty sections."""
    spark = snapshot.sparkSession
    rule26, rule36 = "=" * 26, "=" * 36
    heading = "Department".ljust(NAME_WIDTH)
    fixed = _fixed(0, 0, [""]) + _fixed(0, 2, [rule26]) + _fixed(0, 4, [""])
    fixed += _fixed(1, 0, [heading + SECTION_HEADINGS[1], rule36]) + _fixed(1, 2, [""])
    for s in (2, 3, 4):
        fixed += _fixed(s, 0, ["  ", heading + SECTION_HEADINGS[s], rule36]) + _fixed(s, 2, [""])
    fixed_df = spark.createDataFrame(fixed, "section int, part int, idx int, line string").select(
        "section", "part", "idx", F.lit(None).cast("string").alias("dept_name"),
        F.lit(None).cast("string").alias("dept_no"), "line")
    summary = report_summary(snapshot, as_of).select(
        F.lit(0).alias("section"), (F.col("line_no") * 2 - 1).alias("part"), F.lit(0).alias("idx"),
        F.lit(None).cast("string").alias("dept_name"), F.lit(None).cast("string").alias("dept_no"), "line")

    def body(df: DataFrame, section: int) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.lit(1).alias("part"), F.lit(0).alias("idx"),
                         "dept_name", "dept_no", "line")

    parts = [fixed_df, summary, body(report_managers(snapshot), 1), body(report_headcount(snapshot), 2),
             body(report_avg_salary(snapshot), 3), body(report_max_salary(snapshot), 4)]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    w = Window.partitionBy("section").orderBy("part", "idx", "dept_name", "dept_no")
    return allrows.select(F.col("section").cast("int"), F.row_number().over(w).cast("int").alias("line_no"),
                          "line")


def write_report(report: DataFrame, out_dir: str, spark: SparkSession | None = None) -> str:
    """Write the report lines, in order, as one text file under ``<out_dir>/reports``.

    The report has a fixed number of lines per department, so gathering it
    into one ordered partition is bounded. Returns the folder written, named
    by the run time in epoch milliseconds.
    """
    path = f"{out_dir.rstrip('/')}/reports/report-{int(time.time() * 1000)}.txt"
    (report.repartition(1).sortWithinPartitions("section", "line_no").select("line")
     .write.mode("overwrite").text(path))
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report read back as ``(line_no, line)`` in file order."""
    text = spark.read.text(path)
    order = Window.orderBy(F.monotonically_increasing_id())
    return text.select(F.row_number().over(order).cast("long").alias("line_no"), F.col("value").alias("line"))
