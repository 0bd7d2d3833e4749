"""Write the typed tables as SQL dump files that a database or :mod:`workforce.sources.dumps` can load."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from workforce.schemas import TABLE_SCHEMAS
from workforce.sources.tables import HrTables

SALARY_FILES = 3
ESCAPES = [("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r")]


def sql_value(column: Column, kind) -> Column:
    """A value as SQL text: whole numbers bare, text and dates in single quotes, null as ``NULL``."""
    text = column.cast("string")
    if isinstance(kind, StringType):
        for plain, escaped in ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(escaped))
    if kind.typeName() != "long":
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def _statement(table: str):
    """Turns the tuples of a partition into one INSERT statement, holding back one tuple at a time."""
    def lines(batches: Iterator) -> Iterator:
        import pandas as pd

        held = None
        for batch in batches:
            tuples = batch["value"].tolist()
            if not tuples:
                continue
            first = f"INSERT INTO `{table}` VALUES" if held is None else f"{held},"
            yield pd.DataFrame({"value": [first, *[f"{t}," for t in tuples[:-1]]]})
            held = tuples[-1]
        if held is not None:
            yield pd.DataFrame({"value": [f"{held};"]})

    return lines


def dump_files(t: HrTables) -> dict[str, tuple[str, DataFrame]]:
    """File name to table name and rows; salary rows are dealt over three files by a hash of the row."""
    files = {}
    for name in TABLE_SCHEMAS:
        rows = getattr(t, name)
        if name != "salaries":
            files[f"load_{name}.dump"] = (name, rows)
            continue
        deal = F.pmod(F.xxhash64(*rows.columns), F.lit(SALARY_FILES))
        files |= {f"load_{name}{i + 1}.dump": (name, rows.where(deal == i)) for i in range(SALARY_FILES)}
    return files


def dump_export(t: HrTables, out_dir: str) -> None:
    """Write ``<out_dir>/load_<table>.dump`` for each table, a folder with one complete statement per part file.

    Every row is written once, repeated rows as often as they occur. Tables are written
    where they are read, without a shuffle. A folder that exists already is not replaced.
    """
    for file, (name, rows) in dump_files(t).items():
        values = [sql_value(F.col(f.name), f.dataType) for f in TABLE_SCHEMAS[name].fields]
        tuples = rows.select(F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")")).alias("value"))
        tuples.mapInPandas(_statement(name), "value string").write.text(f"{out_dir.rstrip('/')}/{file}", lineSep="\n")


def read_exported(spark: SparkSession, out_dir: str) -> DataFrame:
    """``table_name`` and ``tuple`` of every tuple in the files that :func:`dump_export` wrote."""
    parts = []
    for name in TABLE_SCHEMAS:
        files = [f"load_{name}{i + 1}.dump" for i in range(SALARY_FILES)] if name == "salaries" else [f"load_{name}.dump"]
        lines = spark.read.text([f"{out_dir.rstrip('/')}/{f}" for f in files], lineSep="\n")
        parts.append(lines.where(F.col("value").startswith("("))
                     .select(F.lit(name).alias("table_name"), F.expr("left(value, length(value) - 1)").alias("tuple")))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
