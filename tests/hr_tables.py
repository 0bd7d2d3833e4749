"""The HR tables under TEST_DATA_DIR in DuckDB, and comparison of its rows with Spark's."""

from __future__ import annotations

import os

import duckdb


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


HR_TABLES = ["employees", "departments", "dept_emp", "dept_manager", "titles", "salaries", "dump_lines"]


def duck(path: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the HR tables under ``path`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in HR_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)


def normalise(rows: list[tuple]) -> list[tuple]:
    """Make values comparable across engines: ints for integral numbers, rounded floats."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 6)
            elif hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same(df, con, sql: str) -> None:
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise([tuple(r) for r in con.execute(sql).fetchall()])
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
