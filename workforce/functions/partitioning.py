"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.session import stored


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when ``df`` has fewer partitions than the cluster has cores.

    CPU-heavy per-row work on a small input (one file, one row group) would
    otherwise run on a single core. A large input read from many files
    already has more partitions than cores and is returned unchanged, so no
    shuffle is added where parallelism exists. Meant for plain scans: on a
    plan with a shuffle, asking for the partition count would run it.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


#: Rows a task sorts and sweeps at once when people's histories are followed.
ROWS_PER_TASK = 500_000


def partitions_for(*tables: DataFrame) -> int:
    """How many partitions share out the rows of ``tables``, :data:`ROWS_PER_TASK` each, and keep every core busy.

    Tasks then need the same memory however long the tables are. Meant for
    stored tables, whose rows Parquet counts without reading them.
    """
    rows = sum(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def number_rows(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's size as ``width``.

    Rows are sorted over all partitions and stored; places follow from the row counts of
    partitions, so a group may be larger than any task could sort.
    """
    rows = stored(rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                  .withColumn("_at", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    same = [f"_group{i}" for i in range(len(groups))]
    runs = (rows.groupBy(*[F.col(g).alias(s) for g, s in zip(groups, same)], F.col("_part").alias("_run"))
            .agg(F.min("_at").alias("_first"), F.count("*").alias("_n")))
    before = Window.partitionBy(*same).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*same, "_run", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                       F.sum("_n").over(Window.partitionBy(*same)).alias("width"))
    match = F.col("_part") == F.col("_run")
    for g, s in zip(groups, same):
        match = match & F.col(g).eqNullSafe(F.col(s))
    return (rows.join(runs, match).withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_part", "_run", "_first", "_before", *same))
