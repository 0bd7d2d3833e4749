"""Oversight between departments: who manages a department, and where they sit.

Department ``x`` is overseen by ``y`` when a manager of ``x`` on the date has
``y`` as home department. The transitive closure is computed by repeated
path doubling over the edge list: each round joins the known paths with
themselves, so chains of length ``L`` close in ``log2(L)`` rounds. Every
round is checkpointed to the session's checkpoint folder, which cuts the
growing lineage and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def oversight_edges(snapshot: DataFrame) -> DataFrame:
    """Distinct edges ``src`` (managed department) to ``dst`` (the manager's home department)."""
    return (snapshot.where(F.col("managed_dept_no").isNotNull())
            .select(F.col("managed_dept_no").alias("src"), F.col("dept_no").alias("dst")).distinct())


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All pairs ``(src, dst)`` joined by a path of one or more edges."""
    paths = edges.select("src", "dst").distinct().checkpoint()
    count = paths.count()
    while True:
        longer = (paths.alias("a").join(paths.alias("b"), F.col("a.dst") == F.col("b.src"))
                  .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst")))
        grown = paths.unionByName(longer).distinct().checkpoint()
        grown_count = grown.count()
        if grown_count == count:
            return grown
        paths, count = grown, grown_count


def dept_oversight_closure(snapshot: DataFrame) -> DataFrame:
    """Per department with an oversight edge: departments reachable above it, and whether it is on a cycle."""
    closure = transitive_closure(oversight_edges(snapshot))
    return closure.groupBy(F.col("src").alias("dept_no")).agg(
        F.count(F.lit(1)).alias("reach"), F.max(F.col("src") == F.col("dst")).alias("in_cycle"))


def approx_distinct_by_dept(departments: DataFrame, dept_emp: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct people who ever belonged to each known department, estimated with theta sketches.

    Every task sketches its own rows and the sketches merge per department, so people are
    never shuffled. A sketch keeps ``2 ** log_entries`` hashes; up to that many people are
    counted exactly, and the error beyond stays around one percent.
    """
    rows = dept_emp.select("emp_no", "dept_no").join(departments.select("dept_no", "dept_name"), "dept_no")
    person = F.concat(F.lit("e"), "emp_no")  # sketches skip empty text, which is an id here
    people = F.theta_sketch_estimate(F.theta_sketch_agg(person, log_entries))
    return rows.groupBy("dept_no", "dept_name").agg(people.cast("long").alias("people"))


APPROX_DISTINCT_EXACT_SQL = """
SELECT e.dept_no, d.dept_name, count(DISTINCT e.emp_no) FROM dept_emp e JOIN departments d ON e.dept_no = d.dept_no
GROUP BY ALL
"""
