"""Exact deduplication that survives very large groups of copies.

Equal texts meet in three steps, each comparing the full text:

1. every task merges the copies it holds itself (the map side of the first
   aggregation),
2. copies from different tasks merge within one of ``salts`` sub-groups, so a
   text that fills a third of the corpus is spread over that many reducers,
3. the few winners of the sub-groups merge into one row per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.key_bitmap import parted

#: Sub-groups that the copies of one text are spread over.
SALTS = 16


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _groups(docs: DataFrame, id_col: str, text_col: str, salts: int) -> DataFrame:
    """``digest, keep_id, group_size`` of every text that occurs more than once."""
    rows = docs.select(F.col(id_col).alias("id"), _text(text_col).alias("content"),
                       F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("content", 256)))
    salted = rows.groupBy("digest", "content", "salt").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    texts = salted.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    # Rows find their group by digest, so two different texts must not share one.
    by_digest = texts.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
        F.count("*").alias("texts"))
    clash = F.raise_error(F.lit("two different texts have the same SHA-256 digest")).cast("bigint")
    return (by_digest.filter("group_size > 1 or texts > 1")
            .select("digest", "keep_id", F.when(F.col("texts") > 1, clash)
                    .otherwise(F.col("group_size")).alias("group_size")))


def _marked(docs: DataFrame, id_col: str, text_col: str, salts: int) -> DataFrame:
    """Each input row as struct ``row`` beside what its group decides about it."""
    spread = F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)).cast("int")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), spread.alias("salt"),
                       F.unhex(F.sha2(_text(text_col), 256)).alias("digest"))
    groups = _groups(docs, id_col, text_col, salts).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, ["digest", "salt"], "left").select(
        "row", "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      salts: int = SALTS) -> DataFrame:
    """One row per document with the copy that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when identical; a null text counts as empty. The largest id of a group
    stays. A null id ranks below every other id; in a group with null ids only,
    every row stays, as do rows that repeat one id with one text, since nothing
    tells them apart. Other columns are ignored. An empty table gives no rows.
    """
    return _marked(docs, id_col, text_col, salts).drop("row")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      salts: int = SALTS) -> DataFrame:
    """One input row for each text, all columns unchanged.

    It is one that :func:`mark_exact_copies` keeps. Of several with the same id, or without
    one, a hash of their other columns decides. Texts whose hash occurs once stay where they are. Of
    the others, the winning row travels with its text through both aggregations, so nothing has to
    be looked up afterwards.
    """
    content_hash = F.xxhash64(_text(text_col))
    shared = docs.groupBy(content_hash.alias("content")).agg(F.count("*").alias("n")).filter("n > 1").select("content")
    docs, alone = parted(docs, content_hash, shared)
    others = F.struct(F.col(text_col).isNull().alias("null_text"), *[c for c in docs.columns if c != text_col])
    rows = docs.select(
        F.unhex(F.sha2(_text(text_col), 256)).alias("digest"), _text(text_col).alias("content"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
        F.struct(F.struct(F.col(id_col).alias("id"), F.xxhash64(others.cast("string"))).alias("rank"), others.alias("row")).alias("best"))
    for keys in (["digest", "content", "salt"], ["digest", "content"]):
        rows = rows.groupBy(*keys).agg(F.max_by("best", "best.rank").alias("best"))
    text = F.when(~F.col("best.row.null_text"), F.col("content")).alias(text_col)
    return rows.select(*[text if c == text_col else F.col("best.row")[c].alias(c) for c in docs.columns]).unionByName(alone)


MARK_EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
