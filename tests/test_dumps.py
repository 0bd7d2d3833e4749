"""The Spark dump reader against a literal character-by-character reader."""

from __future__ import annotations

from collections import Counter

import pytest

import literal_dump_reader as ref
from hr_tables import data_dir
from workforce.sources import dumps
from workforce.sources.tables import read_dump_lines


def _lines(spark, scale):
    return read_dump_lines(spark, data_dir(scale))


def _expected_tuples(rows):
    out = []
    for r in rows:
        for n, (a, b) in enumerate(ref.tuples(r.line), start=1):
            out.append((r.line_id, r.file_name, r.line_no, n, r.line[a + 1:b - 1]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dump_scan(spark, scale):
    lines = _lines(spark, scale)
    got = sorted(tuple(r) for r in dumps.dump_scan(lines).collect())
    assert got == sorted(_expected_tuples(lines.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", list(ref.TABLE_COLUMNS))
def test_load_tables(spark, scale, table):
    lines = _lines(spark, scale)
    want = Counter()
    for r in lines.collect():
        if ref.table_of(r.file_name) != table:
            continue
        for a, b in ref.tuples(r.line):
            vals, reason = ref.decode(table, ref.fields(r.line[a + 1:b - 1]))
            if reason is None:
                want[tuple(vals)] += 1
    got = Counter(tuple(r) for r in dumps.load_table(lines, table).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dump_rejects(spark, scale):
    lines = _lines(spark, scale)
    want = []
    for r in lines.collect():
        table = ref.table_of(r.file_name)
        if not ref.leftover_ok(r.line):
            want.append((r.line_id, r.file_name, r.line_no, 0, None, "unparsed"))
        if table is None:
            continue
        for n, (a, b) in enumerate(ref.tuples(r.line), start=1):
            text = r.line[a + 1:b - 1]
            _, reason = ref.decode(table, ref.fields(text))
            if reason:
                want.append((r.line_id, r.file_name, r.line_no, n, text, reason))
    got = [tuple(r) for r in dumps.dump_rejects(lines).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_odd_shapes(spark):
    # Made-up dump lines covering quoting, headers and broken tuples.
    rows = [
        (1, "x/load_departments.dump", 1, "INSERT INTO `departments` VALUES ('d001','R&D, (EU); x'),"),
        (2, "x/load_departments.dump", 2, r"('d002','O\'Neil'),('d003','O''Neil');"),
        (3, "x/load_departments.dump", 3, "INSERT INTO `departments` VALUES '),"),
        (4, "x/load_departments.dump", 4, ""),
        (5, "x/load_departments.dump", 5, "('d004','unclosed),('d005','x'),"),
        (6, "x/load_departments.dump", 6, "  ('d006' , NULL ,'extra'),\r"),
        (7, "x/load_employees.dump", 1, "(1,'1999-02-30','a','b','M','2000-01-01'),(2,NULL,'a','b','m','2000-01-01'),"),
        (8, "x/load_salaries2.dump", 1, "(1,1.5,'2000-01-01','2001-01-01'),(1,'7','2000-01-01','2001-01-01'),(2,3,'2000-01-01')"),
        (9, "x/load_departments.dump", 7, "INSERT INTO `departments` VALUES junk"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    deps = sorted(tuple(r) for r in dumps.load_table(lines, "departments").collect())
    assert deps == [("d001", "R&D, (EU); x"), ("d002", "O'Neil"), ("d003", "O'Neil"), ("d006", None)]
    rej = sorted((r.line_id, r.tuple_no, r.reason) for r in dumps.dump_rejects(lines).collect())
    assert rej == [(5, 0, "unparsed"), (7, 1, "bad_date"), (7, 2, "bad_gender"), (8, 1, "bad_number"),
                   (8, 3, "missing_fields"), (9, 0, "unparsed")]
    sal = [tuple(r) for r in dumps.union_salary_shards(lines).collect()]
    assert [(s[0], s[2]) for s in sal] == [(2, 7)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_union_salary_shards_counts_per_file(spark, scale):
    lines = _lines(spark, scale)
    want = Counter()
    for r in lines.collect():
        if ref.table_of(r.file_name) != "salaries":
            continue
        shard = int(r.file_name[-6])
        for a, b in ref.tuples(r.line):
            vals, reason = ref.decode("salaries", ref.fields(r.line[a + 1:b - 1]))
            if reason is None:
                want[(shard, *vals)] += 1
    got = Counter(tuple(r) for r in dumps.union_salary_shards(lines).collect())
    assert got == want


def test_dump_to_table_with_caller_schema(spark):
    from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
    # Made-up lines of a table the reader has no built-in schema for.
    rows = [(1, "x/load_titles.dump", 1, "(7,'x, y',42,'2020-02-29'),(8,'z','4.2','2020-02-30'),(9,'w')")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    schema = StructType([StructField("id", StringType()), StructField("label", StringType()),
                         StructField("n", LongType()), StructField("day", DateType())])
    got = [tuple(r) for r in dumps.dump_to_table(lines, "titles", schema, enums={}).collect()]
    import datetime as dt
    assert got == [(1, 1, "7", "x, y", 42, dt.date(2020, 2, 29))]
