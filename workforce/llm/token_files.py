"""A corpus as files of coded token ids, in ascending order of document id.

The files are Parquet with one row for each block of whole documents; the column
``coded`` holds the block in the format of :mod:`workforce.llm.token_coder`. Spark's
writer puts them on any shared storage and replaces what a lost executor had written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.llm.piece_encoder import piece_encoder, tokenizer_path
from workforce.llm.text_block import text_blocks
from workforce.llm.token_coder import decode_block, encode_block

#: A block is closed once it has so many ids.
BLOCK_IDS = 1 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids to a new folder.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. A null or
    empty text has only its end id. Null ids come first; rows with equal ids follow each
    other in any order. Other columns are ignored.
    """
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    id_type = docs.schema[id_col].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        part, start, waiting = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            ids, counts = (np.concatenate([x[i] for x in waiting]) for i in (0, 1))
            coded = encode_block(ids, vocabulary)
            doc_ids = pa.concat_arrays([x[2] for x in waiting])
            row = [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                   pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                   pa.array([counts.tolist()], pa.list_(pa.int64())), pa.array([coded], pa.binary())]
            return pa.RecordBatch.from_arrays(row, ["part", "start", "n_ids", "doc_ids", "counts", "coded"])

        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                waiting.append((ids, np.diff(offsets) + 1, batch.column(0).slice(texts.first, len(texts))))
                size = sum(len(x[0]) for x in waiting)
                if size >= block_ids:
                    yield block()
                    start, waiting = start + size, []
        if waiting:
            yield block()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = id_type.simpleString()
    rows.mapInArrow(encode, f"part int, start bigint, n_ids bigint, doc_ids array<{kind}>, counts array<bigint>, "
                            "coded binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is of its ids as
    little-endian unsigned 32-bit numbers. A damaged block stops the job.
    """
    blocks = spark.read.parquet(path)
    # One row for each written partition, however large the corpus.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    blocks = blocks.join(parts.select("part", before.alias("before")), "part").select(
        (F.col("before") + F.col("start")).alias("start"), "doc_ids", "counts", "coded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = decode_block(batch.column(3)[i].as_py()).astype("<u4")
                counts = batch.column(2)[i].values.to_numpy()
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[i].values, pa.array(batch.column(0)[i].as_py() + ends - counts),
                     pa.array(counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
