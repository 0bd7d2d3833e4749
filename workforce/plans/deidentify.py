"""Copies of the HR tables for people who must not learn who is who."""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.sources.tables import HrTables


def person_code(key: bytes):
    """A function of Spark columns that turns employee numbers into codes under a secret ``key``.

    A code is the keyed digest (HMAC-SHA-256) of the number. The key travels to the tasks inside the
    function, so neither plans nor event logs print it.
    """
    @F.pandas_udf("string")
    def code(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in numbers:
            yield some.map(lambda n: hmac.digest(key, n.encode(), "sha256").hex(), na_action="ignore")

    return code


def deidentified_export(t: HrTables, out_dir: str, key: bytes) -> None:
    """Write the six tables to ``<out_dir>/<table>`` without names, employee numbers and birth days.

    ``person``, a code that is the same in all tables and in every run with the same
    ``key``, stands for the employee number, and ``birth_year`` for the birth date. Rows are neither left out nor merged.
    A folder that exists already is not replaced.
    """
    if len(key) < 16:
        raise ValueError("the key needs at least 16 bytes, or numbers could be found by trying all keys")
    code = person_code(key)
    for name, table in t.__dict__.items():
        if "emp_no" in table.columns:
            table = table.select(code("emp_no").alias("person"), *[c for c in table.columns if c != "emp_no"])
        if name == "employees":
            table = table.select("person", F.year("birth_date").cast("int").alias("birth_year"), "gender", "hire_date")
        table.write.parquet(f"{out_dir.rstrip('/')}/{name}")


def exported_people(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per person in the copies under ``out_dir``: gender, birth year and the number of rows in each copy."""
    names = ["employees", "dept_emp", "dept_manager", "titles", "salaries"]
    rows = None
    for name in names:
        table = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
        known = [F.col(c) if name == "employees" else F.lit(None).cast(kind).alias(c)
                 for c, kind in (("gender", "string"), ("birth_year", "int"))]
        table = table.select("person", *known, F.lit(name).alias("copy"))
        rows = table if rows is None else rows.unionByName(table)
    return rows.groupBy("person").agg(F.max("gender").alias("gender"), F.max("birth_year").alias("birth_year"),
                                      *[F.count_if(F.col("copy") == n).alias(f"n_{n}") for n in names])
