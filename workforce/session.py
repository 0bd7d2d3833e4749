"""Session helpers: a tuned SparkSession and the shared output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every workforce job relies on: adaptive execution to coalesce
# small shuffles and split skewed join partitions at run time, and
# size-checked automatic broadcast of small dimension tables.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


# Target bytes per task for scans and shuffles.
PARTITION_BYTES = 128 * 1024 * 1024


def sized_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes``.

    Shuffles start with about one partition per ``partition_bytes`` of input
    (at least 200) and adaptive execution coalesces the small ones, so a
    100 TB run starts near 800,000 shuffle partitions of ~128 MB rather than
    a fixed 200 of half a terabyte each.
    """
    parts = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
    }


def build_session(master: str | None = None, app_name: str = "workforce",
                  conf: dict[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied.

    ``input_bytes``, when given, sizes partitions with :func:`sized_conf`;
    explicit ``conf`` entries win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = sized_conf(input_bytes) if input_bytes else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder for job output: the cluster's checkpoint folder when set,
    otherwise the SQL warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`output_root` for one job run."""
    return f"{output_root(spark)}/workforce/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under :func:`output_root` and read it back.

    The reread table has a known size, so Spark broadcasts it only when it is
    small, and nothing upstream is computed again if an executor is lost.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
