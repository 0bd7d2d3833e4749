"""Read SQL ``INSERT`` dump text into typed tables with Spark expressions.

A dump line holds an optional ``INSERT INTO `t` VALUES`` header and zero or
more tuples. A tuple is a ``(`` outside quotes up to its matching ``)`` on
the same line; quoted text is ``'...'`` where ``\\'`` and ``''`` stand for a
quote and commas and parentheses are literal. A line with an unclosed quote
gives no tuple. Fields split on commas outside quotes, are trimmed, unquoted,
and a bare ``NULL`` is null. The file name (``load_<table>.dump``, with
``salaries1`` to ``salaries3`` forming ``salaries``) fixes the table.

Everything here is regular-expression work on the JVM side, so each line is
parsed inside whole-stage code generation with no Python per row, and lines
are processed where they are read: parsing adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from workforce.schemas import GENDERS, TABLE_SCHEMAS

# A quoted string: backslash escapes and doubled quotes stay inside it.
QUOTED = r"'(?:[^'\\]++|\\.|'')*+'"
# A line whose quotes all close.
BALANCED_LINE = r"^(?:[^']++|" + QUOTED + r")*+$"
# Group 1 is a whole tuple with its parentheses; quoted text outside tuples is
# matched (and skipped) so that a parenthesis inside quotes never starts one.
TUPLE = QUOTED + r"|(\((?:[^'()]++|" + QUOTED + r")*+\))"
# Replacing matches by group 1 removes tuples and keeps quoted text outside them.
TUPLE_REMOVER = "(" + QUOTED + r")|\((?:[^'()]++|" + QUOTED + r")*+\)"
# Group 1 is one field: commas inside quotes do not split.
FIELD = r"(?:^|,)((?:[^,']++|" + QUOTED + r")*+)"
# The statement header in front of the first tuple.
HEADER = r"(?i)^\s*INSERT\s+INTO\s+(?:`[^`]*`|\S+)\s+VALUES"
# Characters that may remain on a line after its header and tuples are removed.
LEFTOVER_OK = r"^[\s,;')]*$"
# File name to table name; the three salary shards feed one table.
FILE_TABLE = (r"(?:^|/)load_((?:employees|departments|dept_emp|dept_manager|titles)(?=\.)|salaries(?=[123]\.))"
              r"[123]?\.dump$")
SALARY_SHARD = r"(?:^|/)load_salaries([123])\.dump$"

# Enumerated text columns: the allowed values, compared exactly.
ENUMS = {"employees": {"gender": GENDERS}}

REASONS = ["missing_fields", "bad_date", "bad_number", "bad_gender"]


def table_of(file_name: Column) -> Column:
    """Table fed by a dump file, or null for files of no known table."""
    t = F.regexp_extract(file_name, FILE_TABLE, 1)
    return F.when(t != "", t)


def line_tuples(line: Column) -> Column:
    """Array of the tuple texts of a line, parentheses included; empty when a quote is unclosed."""
    found = F.regexp_extract_all(line, F.lit(TUPLE), 1)
    return F.when(line.rlike(BALANCED_LINE), F.filter(found, lambda t: t != "")).otherwise(
        F.array().cast("array<string>"))


def dump_scan(dump_lines: DataFrame, with_fields: int = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per tuple per received line, with its 1-based position in the line.

    With ``with_fields = n`` each row also carries ``fields``, the first
    ``n`` fields of the tuple cleaned by :func:`clean_field`, and
    ``n_fields``, how many fields the tuple has. The raw split happens inside
    the generator's input, once per tuple, so a later filter on decoded
    fields cannot be pushed below the generator and repeat it; the cleaning
    is plain generated code on fixed positions, evaluated once per tuple.
    ``carry`` names further input columns to keep.
    """
    def entry(t: Column) -> Column:
        text = t.substr(F.lit(2), F.length(t) - 2)
        parts = [text.alias("tuple")]
        if with_fields:
            parts.append(F.regexp_extract_all(text, F.lit(FIELD), 1).alias("raw"))
        return F.struct(*parts)

    keep = ["line_id", "file_name", "line_no", *carry]
    exploded = dump_lines.select(*keep, F.posexplode(F.transform(line_tuples(F.col("line")), entry)).alias("pos", "e"))
    cols = ["line_id", "file_name", "line_no", (F.col("pos") + 1).cast("int").alias("tuple_no"),
            F.col("e.tuple").alias("tuple")]
    if not with_fields:
        return exploded.select(*cols, *carry)
    raw = F.col("e.raw")
    cleaned = F.struct(F.array(*[clean_field(F.get(raw, i)) for i in range(with_fields)]).alias("fields"),
                       F.size(raw).alias("n_fields"))
    # A one-row generator fixes the cleaned fields as generator output: later
    # projections and filters read them as columns instead of inlining (and
    # repeating) the cleaning once per reference.
    return exploded.select(*cols, *carry, F.inline(F.array(cleaned)))


# White space trimmed from both ends of a field (Java's \s set).
WHITESPACE = " \t\n\x0b\f\r"


def clean_field(f: Column) -> Column:
    """Trim and unquote one raw field; a bare ``NULL`` becomes null.

    Only fields that contain a backslash or a doubled quote pay for the
    unescaping regular expression.
    """
    f = F.trim(f, F.lit(WHITESPACE))
    quoted = f.startswith("'") & f.endswith("'") & (F.length(f) >= 2)
    inner = f.substr(F.lit(2), F.length(f) - 2)
    escaped = (F.instr(inner, "\\") > 0) | (F.instr(inner, "''") > 0)
    unq = F.when(escaped, F.regexp_replace(inner, r"\\(.)|'(')", "$1$2")).otherwise(inner)
    return F.when(f == "NULL", F.lit(None).cast("string")).when(quoted, unq).otherwise(f)


def split_fields(tuple_text: Column) -> Column:
    """All fields of a tuple, cleaned (for ad-hoc use; the readers use :func:`dump_scan`)."""
    return F.transform(F.regexp_extract_all(tuple_text, F.lit(FIELD), 1), clean_field)


def _is_date(v: Column) -> Column:
    return v.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()


def _is_whole(v: Column) -> Column:
    return v.rlike(r"^[+-]?\d+$") & v.try_cast("long").isNotNull()


def decode_columns(fields: Column, schema: StructType, enums: dict[str, list[str]] | None = None,
                   n_fields: Column | None = None) -> tuple[list[Column], Column]:
    """Typed columns of a tuple by position, and the reject reason (null when valid).

    Reasons, the first that applies: ``missing_fields``, ``bad_date`` (not a
    real ``yyyy-MM-dd`` day; null allowed), ``bad_number`` (not a whole
    number; null allowed), ``bad_gender`` (an enumerated column holding
    anything but one of its values).
    """
    enums = enums or {}
    cols, bad_date, bad_number, bad_enum = [], [], [], []
    for i, f in enumerate(schema.fields):
        v = F.get(fields, i)
        if isinstance(f.dataType, DateType):
            cols.append(F.try_to_date(v, "yyyy-MM-dd").alias(f.name))
            bad_date.append(v.isNotNull() & ~_is_date(v))
        elif isinstance(f.dataType, LongType):
            cols.append(v.try_cast("long").alias(f.name))
            bad_number.append(v.isNotNull() & ~_is_whole(v))
        elif isinstance(f.dataType, StringType):
            cols.append(v.alias(f.name))
            if f.name in enums:
                bad_enum.append(~F.coalesce(v.isin(*enums[f.name]), F.lit(False)))
        else:
            raise TypeError(f"unsupported dump column type {f.dataType} for {f.name}")

    def any_of(conds: list[Column]) -> Column:
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    count = F.size(fields) if n_fields is None else n_fields
    reason = (F.when(count < len(schema.fields), F.lit("missing_fields"))
              .when(any_of(bad_date), F.lit("bad_date"))
              .when(any_of(bad_number), F.lit("bad_number"))
              .when(any_of(bad_enum), F.lit("bad_gender")))
    return cols, reason


def tuples_of(dump_lines: DataFrame, table: str, n_fields: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Tuples of the files feeding ``table``, with their first ``n_fields`` fields split."""
    files = dump_lines.where(table_of(F.col("file_name")) == table)
    return dump_scan(files, with_fields=n_fields, carry=carry)


def dump_to_table(dump_lines: DataFrame, table: str, schema: StructType | None = None,
                  enums: dict[str, list[str]] | None = None, with_reason: bool = False,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode the tuples of ``table``'s dump files into ``schema`` by position.

    Keeps ``line_id`` and ``tuple_no`` as lineage; invalid tuples are dropped
    unless ``with_reason`` is set, in which case all tuples are returned with
    a ``reason`` column (null for valid ones) plus ``file_name``, ``line_no``,
    the tuple text and the input columns named in ``carry``.
    """
    schema = schema or TABLE_SCHEMAS[table]
    if enums is None:
        enums = ENUMS.get(table, {})
    parsed = tuples_of(dump_lines, table, len(schema.fields), carry)
    cols, reason = decode_columns(F.col("fields"), schema, enums, F.col("n_fields"))
    out = parsed.select("line_id", "file_name", "line_no", "tuple_no", "tuple", *carry, *cols, reason.alias("reason"))
    if with_reason:
        return out
    return out.where(F.col("reason").isNull()).select("line_id", "tuple_no", *schema.fieldNames())


def load_table(dump_lines: DataFrame, table: str) -> DataFrame:
    """Valid tuples of ``table`` with its fixed schema; every received line counts."""
    return dump_to_table(dump_lines, table).select(*TABLE_SCHEMAS[table].fieldNames())


def union_salary_shards(dump_lines: DataFrame) -> DataFrame:
    """Valid salary tuples of the three shard files, tagged with the shard number."""
    rows = dump_to_table(dump_lines, "salaries", with_reason=True)
    return (rows.where(F.col("reason").isNull())
            .select(F.regexp_extract("file_name", SALARY_SHARD, 1).cast("int").alias("shard"),
                    *TABLE_SCHEMAS["salaries"].fieldNames()))


def line_leftover(line: Column) -> Column:
    """What remains of a line after removing its header and its tuples."""
    body = F.regexp_replace(line, HEADER, "")
    return F.when(line.rlike(BALANCED_LINE), F.regexp_replace(body, TUPLE_REMOVER, "$1")).otherwise(body)


def unparsed_lines(dump_lines: DataFrame) -> DataFrame:
    """Lines that leave anything but white space or ``,;')`` outside header and tuples."""
    return (dump_lines.where(~line_leftover(F.col("line")).rlike(LEFTOVER_OK))
            .select("line_id", "file_name", "line_no", F.lit(0).alias("tuple_no"),
                    F.lit(None).cast("string").alias("tuple"), F.lit("unparsed").alias("reason")))


def classify_tuples(dump_lines: DataFrame) -> DataFrame:
    """All tuples of all known dump files in one pass, with table, fields and reject reason.

    The reason is chosen by the table the file feeds, so one scan and one
    split serve every table.
    """
    known = dump_lines.withColumn("table", table_of(F.col("file_name"))).where(F.col("table").isNotNull())
    widest = max(len(s.fields) for s in TABLE_SCHEMAS.values())
    parsed = dump_scan(known, with_fields=widest, carry=("table",))
    reason = F.lit(None).cast("string")
    for name, schema in TABLE_SCHEMAS.items():
        _, r = decode_columns(F.col("fields"), schema, ENUMS.get(name, {}), F.col("n_fields"))
        reason = F.when(F.col("table") == name, r).otherwise(reason)
    return parsed.withColumn("reason", reason)


def typed_rows(classified: DataFrame, table: str) -> DataFrame:
    """Valid tuples of one table from :func:`classify_tuples`, in its fixed schema."""
    schema = TABLE_SCHEMAS[table]
    cols, _ = decode_columns(F.col("fields"), schema, ENUMS.get(table, {}), F.col("n_fields"))
    return classified.where((F.col("table") == table) & F.col("reason").isNull()).select(*cols)


def dump_rejects(dump_lines: DataFrame) -> DataFrame:
    """Every tuple or line a strict load would refuse, with the reason."""
    bad = (classify_tuples(dump_lines).where(F.col("reason").isNotNull())
           .select("line_id", "file_name", "line_no", "tuple_no", "tuple", "reason"))
    return unparsed_lines(dump_lines).unionByName(bad)
