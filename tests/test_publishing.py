"""Strict report runs, exports without identities, pay versions, and misspelt people."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import unicodedata

import literal_dump_reader as reader
from hr_tables import assert_same, data_dir, duck
from workforce import jobs
from workforce.operators import groups
from workforce.plans import deidentify
from workforce.sources.tables import read_tables

LINES = "line_id long, file_name string, line_no long, line string, loaded_at timestamp"


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"workforce-{prefix}-")


def _company(salary_end: str = "9999-01-01"):
    """Made-up dump lines of one department with one employee."""
    texts = {"departments": "('d1','Finance');", "employees": "(1,'1980-01-01','A','B','F','2000-01-01');",
             "dept_emp": "(1,'d1','2000-01-01','9999-01-01');", "dept_manager": "(1,'d1','2000-01-01','9999-01-01');",
             "titles": "(1,'Clerk','2000-01-01','9999-01-01');", "salaries1": f"(1,100,'2000-01-01','{salary_end}');"}
    return [(i, f"x/load_{name}.dump", 1, text, dt.datetime(2026, 1, 1)) for i, (name, text) in enumerate(texts.items())]


def test_export_links_rows_without_naming_anyone(spark, odd):
    out, key = _fresh("export"), b"a key made up for this test"
    found = jobs.deidentified_export(spark, odd, out, key)
    con = duck(odd)
    want = con.execute("""
        SELECT emp_no, max(gender), max(year(birth_date)), sum(e), sum(d), sum(m), sum(t), sum(s) FROM (
          SELECT emp_no, gender, birth_date, 1 AS e, 0 AS d, 0 AS m, 0 AS t, 0 AS s FROM employees
          UNION ALL SELECT emp_no, NULL, NULL, 0, 1, 0, 0, 0 FROM dept_emp UNION ALL SELECT emp_no, NULL, NULL, 0, 0, 1, 0, 0 FROM dept_manager
          UNION ALL SELECT emp_no, NULL, NULL, 0, 0, 0, 1, 0 FROM titles UNION ALL SELECT emp_no, NULL, NULL, 0, 0, 0, 0, 1 FROM salaries)
        GROUP BY emp_no""").fetchall()
    import hmac
    codes = {hmac.new(key, r[0].encode(), "sha256").hexdigest(): tuple(r[1:]) for r in want}
    assert {r.person: tuple(r)[1:] for r in found.collect()} == codes and len(codes) == len(want)
    for name, table in read_tables(spark, odd).__dict__.items():
        copy = spark.read.parquet(f"{out}/{name}")
        assert copy.count() == table.count()
        assert not {"emp_no", "first_name", "last_name", "birth_date"} & set(copy.columns)
    plan = read_tables(spark, odd).titles.select(deidentify.person_code(key)("emp_no"))._jdf.queryExecution().toString()
    assert key.decode() not in plan and key.hex() not in plan


def test_salary_versions_against_reading_line_by_line(spark, sf0001, odd):
    for path in (sf0001, odd):
        said = {}
        for line_id, file, line, at in duck(path).execute(
                "SELECT line_id, file_name, line, loaded_at FROM dump_lines ORDER BY loaded_at, line_id").fetchall():
            if reader.table_of(file) != "salaries":
                continue
            for start, end in reader.tuples(line):
                row, reason = reader.decode("salaries", reader.fields(line[start + 1:end - 1]))
                if reason is None:
                    said.setdefault((row[0], row[2]), {})[at.replace(tzinfo=None)] = (row[1], row[3])
        want = set()
        for (emp, day), times in said.items():
            news = []
            for at, value in sorted(times.items()):
                if not news or news[-1][1] != value:
                    news.append((at, value))
            want |= {(emp, day, i + 1, *value, at, news[i + 1][0] if i + 1 < len(news) else None)
                     for i, (at, value) in enumerate(news)}
        found = [tuple(r) for r in jobs.salary_versions(spark, path).collect()]
        assert len(found) == len(want) and set(found) == want


def test_misspelt_people(spark, odd):
    """Made-up people whose names hold every kind of typing error, besides those of a whole table."""
    names = ["Anna Berg", "Ana Berg", "Anan Berg", "Anna Burg", "Anna Brg", "nAna Berg", "Otto Berg", "Otot Berg", "Oto Berge",
             "É A", "É B", "  é   a ", "X ", "Y ", "ab cd", "ba dc", "Anna Bergs", "Anna Bergst"]
    rows = [(f"t{i}", dt.date(1980, 1, 1 + i % 20 // 19), *name.split(" ", 1)) for i, name in enumerate(names)]
    rows += [("u1", None, "Anna", "Berg"), ("u2", dt.date(1981, 1, 1), "Anna", "Berg")]
    made = spark.createDataFrame(rows, "emp_no string, birth_date date, first_name string, last_name string")
    for people in (made, read_tables(spark, odd).employees.select(*made.columns)):
        con = duck(data_dir("odd"))
        con.execute("CREATE TABLE people (emp_no VARCHAR, birth_date DATE, name VARCHAR)")

        def plain(text):
            return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", text or "").casefold()).split())

        con.executemany("INSERT INTO people VALUES (?, ?, ?)", [
            (r.emp_no, r.birth_date, f"{plain(r.first_name)} {plain(r.last_name)}")
            for r in people.distinct().collect() if r.birth_date])
        assert_same(groups.misspelt_people(people), con, groups.MISSPELT_PEOPLE_SQL)


def test_only_names_with_a_near_match_are_compared(spark):
    """Made-up names, of which two differ by one letter."""
    born = dt.date(1980, 1, 1)
    names = spark.createDataFrame([("1", born, "anna berg"), ("2", born, "ana berg"), ("3", born, "otto lund"),
                                   ("4", dt.date(1981, 1, 1), "anna berg")], "id string, birth_date date, name string")
    assert sorted(r.id for r in groups._nearly_shared(names).collect()) == ["1", "2"]
