"""A character-by-character dump reader used only to check the Spark reader.

It follows the dump rules literally and is slow on purpose: clarity over speed.
"""

from __future__ import annotations

import datetime as dt
import re

TABLE_COLUMNS = {
    "employees": ["S", "D", "S", "S", "G", "D"],
    "departments": ["S", "S"],
    "dept_emp": ["S", "S", "D", "D"],
    "dept_manager": ["S", "S", "D", "D"],
    "titles": ["S", "S", "D", "D"],
    "salaries": ["S", "L", "D", "D"],
}


def table_of(file_name: str) -> str | None:
    m = re.search(r"(?:^|/)load_(employees|departments|dept_emp|dept_manager|titles|salaries)[123]?\.dump$",
                  file_name)
    return m.group(1) if m else None


def read_quoted(line: str, i: int) -> int | None:
    """Index just past the quoted string starting at ``line[i] == "'"``, or None if unclosed."""
    j = i + 1
    while j < len(line):
        c = line[j]
        if c == "\\":
            j += 2
            continue
        if c == "'":
            if j + 1 < len(line) and line[j + 1] == "'":
                j += 2
                continue
            return j + 1
        j += 1
    return None


def balanced(line: str) -> bool:
    i = 0
    while i < len(line):
        if line[i] == "'":
            j = read_quoted(line, i)
            if j is None:
                return False
            i = j
        else:
            i += 1
    return True


def tuples(line: str) -> list[tuple[int, int]]:
    """Spans (start, end) of tuples, parentheses included."""
    if not balanced(line):
        return []
    out, i = [], 0
    while i < len(line):
        c = line[i]
        if c == "'":
            i = read_quoted(line, i)
        elif c == "(":
            j, ok = i + 1, False
            while j < len(line):
                if line[j] == "'":
                    j = read_quoted(line, j)
                elif line[j] == "(":
                    break
                elif line[j] == ")":
                    ok = True
                    break
                else:
                    j += 1
            if ok:
                out.append((i, j + 1))
                i = j + 1
            else:
                i += 1
        else:
            i += 1
    return out


def fields(text: str) -> list[str | None]:
    raw, cur, i = [], [], 0
    while i < len(text):
        c = text[i]
        if c == "'":
            j = read_quoted(text, i)
            j = len(text) if j is None else j
            cur.append(text[i:j])
            i = j
        elif c == ",":
            raw.append("".join(cur))
            cur = []
            i += 1
        else:
            cur.append(c)
            i += 1
    raw.append("".join(cur))
    out = []
    for f in raw:
        f = f.strip(" \t\n\x0b\f\r")
        if f == "NULL":
            out.append(None)
        elif len(f) >= 2 and f[0] == "'" and f[-1] == "'":
            inner, k, s = f[1:-1], 0, []
            while k < len(inner):
                if inner[k] == "\\" and k + 1 < len(inner):
                    s.append(inner[k + 1])
                    k += 2
                elif inner[k] == "'" and k + 1 < len(inner) and inner[k + 1] == "'":
                    s.append("'")
                    k += 2
                else:
                    s.append(inner[k])
                    k += 1
            out.append("".join(s))
        else:
            out.append(f)
    return out


def parse_date(v: str) -> dt.date | None:
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def decode(table: str, fs: list[str | None]) -> tuple[list | None, str | None]:
    kinds = TABLE_COLUMNS[table]
    if len(fs) < len(kinds):
        return None, "missing_fields"
    vals, bad = [], set()
    for kind, v in zip(kinds, fs):
        if v is None:
            if kind == "G":
                bad.add("bad_gender")
            vals.append(None)
        elif kind == "D":
            d = parse_date(v)
            if d is None:
                bad.add("bad_date")
            vals.append(d)
        elif kind == "L":
            ok = re.fullmatch(r"[+-]?\d+", v) and -2**63 <= int(v) < 2**63
            if not ok:
                bad.add("bad_number")
            vals.append(int(v) if ok else None)
        else:
            if kind == "G" and v not in ("M", "F", "U"):
                bad.add("bad_gender")
            vals.append(v)
    for reason in ("bad_date", "bad_number", "bad_gender"):
        if reason in bad:
            return None, reason
    return vals, None


def leftover_ok(line: str) -> bool:
    body = re.sub(r"(?i)^\s*INSERT\s+INTO\s+(?:`[^`]*`|\S+)\s+VALUES", "", line)
    if balanced(line):
        spans = tuples(body)
        keep, prev = [], 0
        for a, b in spans:
            keep.append(body[prev:a])
            prev = b
        keep.append(body[prev:])
        body = "".join(keep)
    return re.fullmatch(r"[\s,;')]*", body) is not None
