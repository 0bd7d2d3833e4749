"""Writing jobs: resumable backfills, the in-place merge, streams and the report file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from workforce import jobs
from workforce.operators import metrics as met
from workforce.operators import snapshot as snp
from workforce.plans import backfill as bkf
from workforce.sources.tables import  read_tables


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"workforce-{prefix}-")


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_snapshot_backfill_resumes(spark, sf0001):
    t = read_tables(spark, sf0001)
    out = _fresh("backfill")
    bkf.snapshot_backfill(spark, t, out, 2019, 2021, batch_size=2)
    assert bkf.completed_dates(spark, out) == {dt.date(y, 12, 31) for y in (2019, 2020, 2021)}
    # A stopped run may leave a partition without its completion mark: made-up stray rows.
    stray = snp.employee_snapshot(t, "2022-12-31").limit(3)
    stray.write.mode("append").partitionBy("as_of").parquet(f"{out}/data")
    table = bkf.snapshot_backfill(spark, t, out, 2019, 2023, batch_size=2)
    for d in ("2020-12-31", "2022-12-31", "2023-12-31"):
        got = table.where(F.col("as_of") == F.lit(d).cast("date")).select(*snp.SNAPSHOT_COLS)
        assert _same(got, snp.employee_snapshot(t, d))
    marks = spark.read.parquet(f"{out}/_completed")
    assert marks.count() == 5 and marks.distinct().count() == 5


def test_monthly_metrics_backfill(spark, sf0001):
    t = read_tables(spark, sf0001)
    out = _fresh("monthly")
    table = bkf.monthly_metrics_backfill(spark, t, out, 2011, 2012, batch_size=5)
    assert table.select("as_of").distinct().count() <= 24
    for d in ("2011-01-31", "2012-02-29", "2012-12-31"):
        got = table.where(F.col("as_of") == F.lit(d).cast("date")).drop("as_of")
        assert _same(got, met.dept_gender_metrics(snp.employee_snapshot(t, d)))


def test_salary_merge_runs_again_on_the_same_folder(spark, sf0001):
    out = _fresh("merge-job")
    first = jobs.salary_merge(spark, sf0001, out)
    assert _same(first, jobs.salary_merge(spark, sf0001, out))


def _split_by(df, col, parts, folder):
    """Write ``df`` as ``parts`` files ordered by ``col`` into ``folder``; returns their paths."""
    ordered = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_dump_to_report_writes_one_ordered_file(spark, sf0001):
    out = _fresh("report")
    report = jobs.dump_to_report(spark, sf0001, "2024-12-31", out)
    folder = os.path.join(out, "reports")
    names = os.listdir(folder)
    assert len(names) == 1 and names[0].startswith("report-")
    parts = [f for f in os.listdir(os.path.join(folder, names[0])) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, names[0], parts[0]), encoding="utf-8") as fh:
        text = fh.read().split("\n")[:-1]
    want = [r.line for r in report.orderBy("section", "line_no").collect()]
    assert text == want
    counts = {r.table_name: (r.accepted, r.rejected) for r in jobs.dump_ingest(spark, sf0001, _fresh("ing")).collect()}
    assert set(counts) == {"employees", "departments", "dept_emp", "dept_manager", "titles", "salaries"}


def test_report_sink_reads_back_in_order(spark, sf0001):
    got = [r.line for r in jobs.report_sink(spark, sf0001, "2024-12-31", _fresh("sink")).orderBy("line_no").collect()]
    want = [r.line for r in jobs.report_lines(spark, sf0001, "2024-12-31").orderBy("section", "line_no").collect()]
    assert got == want


class Stopped(Exception):
    """Stands for a stop of the whole process."""


def _stop_before_writing(monkeypatch, name_part):
    """Stop the job where it would write to a path that holds ``name_part``."""
    from pyspark.sql import DataFrameWriter
    write = DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if name_part in path:
            raise Stopped(path)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


def test_long_pay_history_is_spread_over_tasks(spark):
    from workforce.operators import assignments as asg
    from workforce.schemas import TABLE_SCHEMAS
    names = {t: TABLE_SCHEMAS[t] for t in ("employees", "departments", "dept_manager")}
    people = spark.range(400).select(
        F.col("id").cast("string").alias("emp_no"), F.lit(None).cast("date").alias("birth_date"), F.lit("a").alias("first_name"),
        F.lit("b").alias("last_name"), F.lit("F").alias("gender"), F.lit(None).cast("date").alias("hire_date"))
    none = {t: spark.createDataFrame([], names[t]) for t in ("departments", "dept_manager")}
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int"))
    # A third of all rows belong to person 0.
    pay = spark.range(6000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 400).cast("string").alias("emp_no"),
                                   F.col("id").alias("salary"), day.alias("from_date"), day.alias("to_date"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "64",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = asg.join_salaries(people, none["dept_manager"], none["departments"], pay)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 6000 and max(sizes) < 1200
