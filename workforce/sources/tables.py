"""Typed HR tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from workforce.functions.partitioning import spread
from workforce.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class HrTables:
    """The six effective-dated HR tables as DataFrames."""

    employees: DataFrame
    departments: DataFrame
    dept_emp: DataFrame
    dept_manager: DataFrame
    titles: DataFrame
    salaries: DataFrame

    def replace(self, **tables: DataFrame) -> "HrTables":
        return HrTables(**{**self.__dict__, **tables})


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``<path>/<name>.parquet`` and project it to the table's schema.

    Selecting the schema's columns by name keeps the scan pruned to them.
    """
    df = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, path: str) -> HrTables:
    """Read all six HR tables from one folder."""
    return HrTables(**{name: read_table(spark, path, name) for name in TABLE_SCHEMAS})


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the received dump lines table (``dump_lines.parquet``).

    Parsing dump text is CPU-heavy, so a scan with fewer partitions than the
    cluster has cores (a single small file) is spread over all of them.
    """
    return spread(spark.read.parquet(f"{path.rstrip('/')}/dump_lines.parquet"))
