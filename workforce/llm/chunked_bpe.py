"""Byte-level BPE encoding that encodes chunks shared by documents once.

A rolling hash cuts texts into chunks where the text itself says so, so passages that
documents share fall into the same chunks. Whatever lies inside a chunk is encoded at
its first occurrence and reused at the others. What a join of two chunks cuts through
is encoded again, from the last place before it to the first place after it where the
tokenizer splits the text anyway, so that both sides agree with the whole text's ids.
Decoding must then give the text back; a text for which it doesn't is encoded whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from workforce.llm.piece_encoder import PieceEncoder, piece_encoder, piece_starts, text_offsets, tokenizer_path
from workforce.llm.text_block import SpanHasher, TextBlock, ragged, text_blocks

#: Bytes under the rolling hash, and the mean length of a chunk.
ROLLING_BYTES = 16
CHUNK_BYTES = 64
#: Bytes of text encoded at once. Hashes and ids of a block take many times its size.
ENCODED_BYTES = 512 << 10
#: A cut inside a text depends on this many bytes before it.
_CONTEXT = 4


class ByteTable:
    """Bytes and decimal digits of every id of a byte-level tokenizer."""

    def __init__(self, tokenizer):
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(plain)]
        # Printable bytes stand for themselves; the others follow from U+0100 on.
        to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        size = tokenizer.get_vocab_size()
        self.bytes = np.empty(size, object)
        self.digits = np.empty(size, object)
        for i in range(size):
            token = tokenizer.id_to_token(i) or ""
            known = all(c in to_byte for c in token)
            self.bytes[i] = bytes(to_byte[c] for c in token) if known else token.encode()
            self.digits[i] = b"%d" % i

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.bytes[ids].tolist())


@lru_cache(maxsize=2)
def byte_table(path: str) -> ByteTable:
    return ByteTable(piece_encoder(path).tokenizer)


def encode_chunks(encoder: PieceEncoder, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids start (one more at the end)."""
    starts = piece_starts(block)
    ends = np.append(starts[1:], len(block.data))
    hasher = SpanHasher(block.data)
    rolling = hasher.every(ROLLING_BYTES) if len(block.data) >= ROLLING_BYTES else np.zeros(0, np.uint64)
    joins = np.flatnonzero(rolling % np.uint64(CHUNK_BYTES) == 0) + ROLLING_BYTES
    joins = np.unique(np.concatenate([joins, block.offsets]))
    _, original, which = np.unique(hasher(joins[:-1], joins[1:]), return_index=True, return_inverse=True)
    original = original[which]  # of each chunk, its first occurrence
    chunk = np.searchsorted(joins, starts, side="right") - 1
    inside = np.flatnonzero((starts >= joins[chunk] + _CONTEXT) & (ends < joins[chunk + 1]))
    first_inside = np.searchsorted(chunk[inside], np.arange(len(joins)))
    known = inside[original[chunk[inside]] != chunk[inside]]
    place = np.searchsorted(inside, known) - first_inside[chunk[known]]
    twin = inside[first_inside[original[chunk[known]]] + place]
    new = np.ones(len(starts), bool)
    new[known] = False
    first, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    ids, first[new], count[new] = encoder.spans(block, starts[new], ends[new], hasher)
    first[known], count[known] = first[twin], count[twin]
    return ids[ragged(first, count)], text_offsets(block, starts, count)


def encoded_texts(path: str, block: TextBlock) -> Iterator[tuple[np.ndarray, bytes]]:
    """Ids and decoded bytes of every text of a block, in order."""
    encoder, table = piece_encoder(path), byte_table(path)
    ids, offsets = encode_chunks(encoder, block)
    for i in range(len(block)):
        own, text = ids[offsets[i]:offsets[i + 1]], block.text(i)
        decoded = table.decode(own)
        if decoded != text:
            own = np.array(encoder.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids,
                           np.int32)
            decoded = table.decode(own).decode("utf-8", "replace").encode()
        yield own, decoded


def encode_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: the ids of each whole text, one row for each input row.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    A null or empty text has no ids. Other columns are ignored.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), ENCODED_BYTES):
                found = [ids for ids, _ in encoded_texts(path, block)]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, StructType([StructField("doc_id", rows.schema["doc_id"].dataType),
                                               StructField("ids", ArrayType(IntegerType()))]))


def encoding_digests(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: what :func:`encode_documents` gives, as digests.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of the
    text that the ids decode to. Null and empty texts have no ids.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), ENCODED_BYTES):
                counts, of_ids, of_text = [], [], []
                for ids, decoded in encoded_texts(path, block):
                    counts.append(len(ids))
                    of_ids.append(hashlib.sha256(b",".join(byte_table(path).digits[ids].tolist())).hexdigest())
                    of_text.append(hashlib.sha256(decoded).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(counts, pa.int64()),
                     pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(digest, StructType([
        StructField("doc_id", rows.schema["doc_id"].dataType), StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]))
