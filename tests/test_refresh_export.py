"""Refreshed month-end metrics against metrics computed anew, and dump files against a literal reader."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import literal_dump_reader as reader
import pytest
from hr_tables import data_dir, duck

from workforce import jobs
from workforce.plans import dump_export
from workforce.schemas import TABLE_SCHEMAS
from workforce.sources import dumps
from workforce.sources.tables import read_tables

LINES = "line_id long, file_name string, line_no long, line string, loaded_at timestamp"


def _check(changes, old, new):
    want = {k: (*old.get(k, (None,) * 3), *new.get(k, (None,) * 3)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    found = changes.collect()
    assert len(found) == len(want)
    assert {(r.as_of, r.dept_no, r.gender): (r.old_headcount, r.old_avg_salary, r.old_max_salary, r.new_headcount,
                                             r.new_avg_salary, r.new_max_salary) for r in found} == want
    return want


def _tuple_text(table: str, row: tuple) -> str:
    def text(value):
        if value is None:
            return "NULL"
        if isinstance(value, int):
            return str(value)
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r") + "'"
    return "(" + ",".join(map(text, row)) + ")"


def _check_files(found, tables: dict[str, list[tuple]], out: str):
    want = sorted((name, _tuple_text(name, row)) for name, rows in tables.items() for row in rows)
    assert sorted(map(tuple, found.collect())) == want
    for name in TABLE_SCHEMAS:
        for part in glob.glob(f"{out}/load_{name}*.dump/part-*"):
            with open(part, encoding="utf-8", newline="") as file:
                lines = file.read().split("\n")
            assert lines.pop() == ""
            if lines:
                assert lines[0] == f"INSERT INTO `{name}` VALUES" and lines[-1].endswith(");")
                assert all(line.startswith("(") and line.endswith("),") for line in lines[1:-1])
                assert all(reader.balanced(line) and len(reader.tuples(line)) == 1 for line in lines[1:])
    assert len(glob.glob(f"{out}/load_*.dump")) == 8


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export(spark, scale):
    out = tempfile.mkdtemp(prefix="workforce-dumps-")
    con = duck(data_dir(scale))
    tables = {name: con.execute(f"SELECT {', '.join(s.fieldNames())} FROM {name}").fetchall() for name, s in TABLE_SCHEMAS.items()}
    _check_files(jobs.dump_export(spark, data_dir(scale), out), tables, out)


def test_export_of_odd_text_and_empty_tables(spark, sf0001):
    """Names made up for the test, with every character that needs care."""
    names = ["O'Hara", "a\\", "\\'", "line\nbreak\r\n", "a,b),(c;", "", " é ", None, "NULL"]
    empty = read_tables(spark, sf0001)
    empty = empty.replace(**{n: t.limit(0) for n, t in empty.__dict__.items()})
    rows = [(f"d{i % 4}", name) for i, name in enumerate(names)] * 2
    out = tempfile.mkdtemp(prefix="workforce-dumps-")
    dump_export.dump_export(empty.replace(departments=spark.createDataFrame(rows, TABLE_SCHEMAS["departments"])), out)
    _check_files(dump_export.read_exported(spark, out), {"departments": rows}, out)
