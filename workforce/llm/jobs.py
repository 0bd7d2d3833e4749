"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.chunked_bpe import encoding_digests
from workforce.llm.exact_dedup import SALTS, mark_exact_copies
from workforce.llm.hyperminhash import near_duplicates
from workforce.llm.language_codes import fit_languages, identify_languages
from workforce.llm.line_frequency import line_quality
from workforce.llm.merkle_manifest import fold_proof, merkle_proofs, proof_siblings, record_digest
from workforce.llm.poisson_mix import mix_sources
from workforce.llm.quality_classifier import fit_quality, measure_documents, score_quality
from workforce.llm.scratch import stored
from workforce.llm.suffix_groups import remove_repeated_bytes
from workforce.llm.superkmers import remove_repeated_words
from workforce.llm.token_files import read_token_files, write_token_files
from workforce.llm.toxicity import fit_toxicity, score_toxicity
from workforce.llm.vector_codes import compress_vectors
from workforce.session import fresh_output_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two of three folds; ``held_out`` marks the third."""
    docs = documents(spark, folder)
    found = identify_languages(docs, fit_languages(docs.filter(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be toxic, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(fold(4) != 2).select("doc_id", "toxic")
    found = score_toxicity(docs, fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id")))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be good, learned from two of three folds; ``held_out`` marks the third."""
    measured = stored(measure_documents(documents(spark, folder)), "text-statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(fold(3) != 1).select("doc_id", "quality")
    found = score_quality(measured, fit_quality(measured.join(labels, "doc_id")))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for every document's text."""
    return mark_exact_copies(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, repeated page furniture and the verdict for every document."""
    return line_quality(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that large sources lose some of their weight."""
    return mix_sources(documents(spark, folder), copy_col="copy")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as coded token ids and read the files back."""
    path = fresh_output_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path)
    return read_token_files(spark, path)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return encoding_digests(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(documents(spark, folder), shingle_words=2)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return remove_repeated_bytes(documents(spark, folder))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 20 words that occur earlier."""
    return remove_repeated_words(documents(spark, folder))


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the dataset's Merkle tree, and whether it still has it once some have lost their line feeds."""
    docs = documents(spark, folder)
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = merkle_proofs(docs.select("doc_id", "source", record_digest(*values, F.col("text")).alias("leaf"),
                                      record_digest(*values, changed).alias("changed_leaf")))
    found = found.withColumn("folded_root", fold_proof(F.col("changed_leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof_siblings(F.col("proof")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, how far it is from the vector, and how far all codes of its label are from theirs."""
    found, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = stored(found.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")), "vector-codes")
    labels = (found.groupBy("label").agg(F.sum("error").alias("label_error"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).alias("labels"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    same = (F.col("codes.salt") == F.col("labels.salt")) & F.col("codes.label").eqNullSafe(F.col("labels.label"))
    return found.alias("codes").join(labels, same).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                                           F.lit(digest).alias("codebooks_sha256"))
