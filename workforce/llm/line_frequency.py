"""Quality rules with lines that a host repeats over its documents.

Menus, notices and other page furniture recur on many documents of one host.
Lines are normalised and hashed, each line's documents are counted per host, and
lines above the host's limit are removed. A document of which too little is left
is rejected, as is one that breaks a rule about its own text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.key_bitmap import parted
from workforce.llm.scratch import stored

SPACE = " \t\n\x0b\f\r"
SPACES = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Sub-groups that the documents with one line are spread over.
SALTS = 16


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A line is removed when more than ``min_documents`` of its host's documents
    have it. A document is depleted when less than ``min_left`` of its words are
    left.
    """

    min_documents: int = 10
    min_left: float = 0.2
    min_words: int = 20
    max_repeated_percent: int = 30


def _line_hash(line: Column) -> Column:
    """Lines that differ in case, spacing or digits alone count as one."""
    plain = F.regexp_replace(F.lower(F.btrim(line, F.lit(SPACE))), SPACES, " ")
    return F.xxhash64(F.regexp_replace(plain, "[0-9]+", "0"))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")


def frequent_lines(docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text",
                   host_col: str = "source") -> DataFrame:
    """``host, line``: hashes of the lines that are above the limit in a host, one a row."""
    lines = F.array_distinct(F.transform(_lines(F.col(text_col)), _line_hash))
    return (docs.select(F.col(host_col).alias("host"), F.explode(lines).alias("line")).groupBy("host", "line")
            .agg(F.count("*").alias("documents")).filter(F.col("documents") > rules.min_documents).drop("documents"))


def _frequent_by_text(docs: DataFrame, rules: LineRules, text_col: str, host_col: str) -> DataFrame:
    """``host, content, frequent``: the frequent lines that each text of a host has, by the text's hash.

    Should two texts share a hash, both get the lines of both, which are frequent in their host.
    """
    limits = stored(frequent_lines(docs, rules, text_col, host_col), "frequent-lines").select(
        "host", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    lines = F.array_distinct(F.transform(_lines(F.col(text_col)), _line_hash))
    own = docs.select(F.col(host_col).alias("own_host"), F.xxhash64(text_col).alias("content"), F.explode(lines).alias("own_line"))
    own = own.withColumn("own_salt", F.pmod("content", F.lit(SALTS)).cast("int"))
    found = own.join(limits, F.col("own_host").eqNullSafe(F.col("host")) & (F.col("own_line") == F.col("line"))
                     & (F.col("own_salt") == F.col("salt")))
    return stored(found.groupBy("host", "content").agg(F.collect_set("line").alias("frequent")), "frequent-by-text")


def _own_text_measures(rows: DataFrame) -> DataFrame:
    """Add the measures that a text gives by itself; ``rows`` has ``text`` without nulls.

    Steps that use a value more than once stand in projections of their own, so
    that the value is computed once.
    """
    trimmed = F.btrim("text", F.lit(SPACE))
    rows = rows.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>"))
                           .otherwise(F.split(trimmed, SPACES)))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    rows = rows.withColumn("windows", F.when(F.size("words") > WINDOW, windows))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("ranked", F.when(repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twin = lambda x, j: (F.get("ranked", j - 1)["h"] == x["h"]) | (F.get("ranked", j + 1)["h"] == x["h"])
    rows = rows.withColumn("starts", F.sort_array(F.transform(
        F.filter("ranked", lambda x, j: F.coalesce(twin(x, j), F.lit(False))), lambda x: x["i"])))
    covered = F.aggregate(F.transform("starts", lambda p, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    length = F.char_length("text")
    return (rows.withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.char_length(F.translate("text", SPACE, "")).cast("long"))
            .withColumn("n_symbols", (length - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")))


def _judged(docs: DataFrame, frequent: DataFrame, rules: LineRules, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Each input row as struct ``row`` with its measures, its lines and the verdict."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("own_content"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(host_col).alias("own_host"))
    rows = _own_text_measures(rows).withColumn("lines", _lines(F.col("text")))
    n_lines = lambda x: F.size(x).cast("long")
    # Each line's hash and words are all that the join has to carry of a text.
    rows = (rows.withColumn("n_dup_lines", n_lines("lines") - n_lines(F.array_distinct("lines")))
            .withColumn("lines", F.transform("lines", lambda x: F.struct(
                _line_hash(x).alias("line"), F.size(F.split(F.btrim(x, F.lit(SPACE)), SPACES)).alias("words"))))
            .drop("words", "windows", "ranked", "starts"))
    rows = rows.join(frequent, F.col("own_host").eqNullSafe(F.col("host")) & (F.col("own_content") == F.col("content")), "left")
    gone = F.filter("lines", lambda x: F.array_contains("frequent", x["line"]))
    rows = rows.withColumn("removed_words", F.when(F.col("frequent").isNull(), 0).otherwise(
        F.aggregate(gone, F.lit(0), lambda n, x: n + x["words"])))
    failed = ((F.col("n_words") < rules.min_words)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeated_percent))
    left = F.col("n_words") - F.col("removed_words")
    return (rows.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= F.col("n_words") * rules.min_left)))


def line_quality(docs: DataFrame, rules: LineRules = LineRules(), id_col: str = "doc_id",
                 text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document with its measures and whether it stays.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, removed_words``. A null text has no words and is rejected. A
    null host is a host of its own. Repeated rows each count as a document. Other
    columns are ignored. An empty table gives no rows.
    """
    frequent = _frequent_by_text(docs, rules, text_col, host_col)
    return _judged(docs, frequent, rules, id_col, text_col, host_col).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "removed_words")


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), id_col: str = "doc_id",
                    text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows that :func:`line_quality` keeps, their texts without the frequent lines.

    The other columns stay as they are. Only texts that may have a frequent line are shuffled.
    """
    frequent = _frequent_by_text(docs, rules, text_col, host_col)
    some, rest = parted(docs, F.xxhash64(text_col), frequent.select("content"))
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("frequent", _line_hash(x)))
    text = F.when(F.col("removed_words") > 0, F.array_join(lines, "\n")).otherwise(F.col("text"))
    row = F.struct(*[F.col("cleaned").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])

    def cleaned(part: DataFrame, found: DataFrame) -> DataFrame:
        judged = _judged(part, found, rules, id_col, text_col, host_col).withColumn("cleaned", text)
        # A filter on the verdict would be moved below the measures and compute them anew for every word.
        return judged.select(F.explode(F.when(F.col("kept"), F.array(row))).alias("row")).select("row.*")

    return cleaned(some, frequent).unionByName(cleaned(rest, frequent.filter("false")))
