"""Resumable backfills: a table partitioned by ``as_of``, one partition per schedule date.

Dates are processed in batches. Each batch is one job that computes all its
dates together and overwrites exactly its own partitions (dynamic partition
overwrite), so a partition is never written twice over and a stopped batch
leaves nothing half-counted. After a batch commits, its dates are appended to
a ``_completed`` marker table; a rerun computes only the dates not listed
there.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from workforce.functions.temporal import month_ends, year_ends
from workforce.operators.metrics import COHORT_KEY
from workforce.operators.schedule import month_end_days, snapshot_on_days, year_end_days
from workforce.operators.timeline import snapshot_runs
from workforce.sources.tables import HrTables


def completed_dates(spark: SparkSession, out_dir: str) -> set[_dt.date]:
    """Dates already written by earlier runs (a handful of rows of schedule metadata)."""
    try:
        marks = spark.read.parquet(f"{out_dir.rstrip('/')}/_completed")
    except AnalysisException:
        return set()
    return {r.as_of for r in marks.select("as_of").distinct().collect()}


def run_backfill(spark: SparkSession, dates: list[_dt.date], out_dir: str,
                 compute: Callable[[list[_dt.date]], DataFrame], batch_size: int,
                 file_per_date: bool = False) -> DataFrame:
    """Write ``compute(batch)`` for every batch of not yet completed dates; return the table.

    ``file_per_date`` gathers each date's rows into one file, for outputs
    that are small per date (aggregates); large per-date outputs keep the
    partitioning they are computed with.
    """
    out_dir = out_dir.rstrip("/")
    data_path, marks_path = f"{out_dir}/data", f"{out_dir}/_completed"
    done = completed_dates(spark, out_dir)
    todo = [d for d in sorted(dates) if d not in done]
    for i in range(0, len(todo), batch_size):
        batch = todo[i:i + batch_size]
        rows = compute(batch).where(F.col("as_of").isin(batch))
        if file_per_date:
            rows = rows.repartition("as_of")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(data_path))
        spark.createDataFrame([(d,) for d in batch], "as_of date").write.mode("append").parquet(marks_path)
    return spark.read.parquet(data_path)


def snapshot_backfill(spark: SparkSession, t: HrTables, out_dir: str, first_year: int = 1990,
                      last_year: int = 2026, batch_size: int = 13) -> DataFrame:
    """The employee snapshot on every 31 December of ``first_year..last_year``."""
    def compute(batch: list[_dt.date]) -> DataFrame:
        return snapshot_on_days(t, year_end_days(min(batch).year, max(batch).year))
    return run_backfill(spark, year_ends(first_year, last_year), out_dir, compute, batch_size)


def metrics_on_days(snapshot: DataFrame) -> DataFrame:
    """Headcount, truncated mean and top salary per date, department and gender."""
    return snapshot.groupBy("as_of", *COHORT_KEY).agg(
        F.count(F.lit(1)).alias("headcount"), F.expr("sum(salary) div count(1)").alias("avg_salary"),
        F.greatest(F.max("salary"), F.lit(0).cast("long")).alias("max_salary"))


def monthly_metrics_backfill(spark: SparkSession, t: HrTables, out_dir: str, first_year: int = 1990,
                             last_year: int = 2026, batch_size: int = 148) -> DataFrame:
    """Department and gender metrics on the last day of every month of the span.

    The snapshot runs are computed once per call and checkpointed; each
    batch then explodes every run into the month ends it covers (exactly one
    row per person and month in the snapshot) and aggregates.
    """
    runs: list[DataFrame] = []

    def compute(batch: list[_dt.date]) -> DataFrame:
        if not runs:
            runs.append(snapshot_runs(t).checkpoint())
        days = month_end_days(min(batch), max(batch))
        rows = runs[0].select("*", F.explode(days(F.col("valid_from"), F.col("valid_to"))).alias("as_of"))
        return metrics_on_days(rows)

    out = run_backfill(spark, month_ends(first_year, last_year), out_dir, compute, batch_size, file_per_date=True)
    return out.select("as_of", *COHORT_KEY, "headcount", "avg_salary", "max_salary")
