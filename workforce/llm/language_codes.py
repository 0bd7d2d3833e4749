"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit a binary classifier over hashed byte
n-grams learns which languages have it set; the language whose codeword has the
least loss against all classifiers' outputs wins, each bit weighing as much as its
classifier is reliable. Some classifiers may err without changing the winner.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.text_block import LOWER, TextBlock, text_blocks
from workforce.session import stored

N_GRAMS = 4096
CODE_BITS = 15
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``codes[l, b]`` is 1 or -1; classifier ``b`` gives ``profile @ weights[:, b] + bias[b]``."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliability: np.ndarray

    def losses(self, profiles: np.ndarray) -> np.ndarray:
        outputs = profiles @ self.weights + self.bias
        loss = np.logaddexp(0, -outputs[:, None, :] * self.codes)
        return loss @ self.reliability


def codewords(count: int, bits: int = CODE_BITS) -> np.ndarray:
    """Codewords far apart: the best of many random draws, the same on every run."""
    random, best, apart = np.random.default_rng(7), None, -1
    for _ in range(300):
        codes = random.choice([-1, 1], (count, bits))
        distance = (bits - codes @ codes.T) // 2
        least = distance[~np.eye(count, dtype=bool)].min() if count > 1 else bits
        split = int((abs(codes.sum(0)) < count).sum()) if count > 1 else bits
        if least * bits + split > apart:
            best, apart = codes, least * bits + split
    return best


def profiles(block: TextBlock) -> np.ndarray:
    """Per text, square roots of the shares of its hashed byte pairs and triples."""
    data = LOWER[block.data].astype(np.int64)
    sizes = np.diff(block.offsets)
    text = np.repeat(np.arange(len(block)), sizes)
    counts = np.zeros(len(block) * N_GRAMS)
    if len(data) > 2:
        pair = data[:-1] * 0x9E37 + data[1:] * 0x85EB
        triple = pair[:-1] + data[2:] * 0xC2B3
        for gram, width in ((pair, 2), (triple + 0x2545F, 3)):
            own = text[: len(gram)] == text[width - 1:]
            bucket = (gram * 0x2C1B3C6D >> 15) % N_GRAMS
            counts += np.bincount((text[: len(gram)] * N_GRAMS + bucket)[own], minlength=len(counts))
    counts = counts.reshape(-1, N_GRAMS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def fit_languages(labelled: DataFrame, per_language: int = 400, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language, those with the smallest hashes of their ids.

    Only hashes below a limit are ranked. It follows from a language's size and lets about twice
    the wanted number pass, so no task ranks more than that, however common a language is. Rows without
    id, text or language are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.dropna()
    ranked = Window.partitionBy("lang").orderBy("hash", "id")
    # Stored, so that Spark knows that it is small and does not shuffle all rows by language to join it.
    sizes = stored(rows.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    share = (2 * per_language + 100) / F.col("size")
    chosen = (rows.select("id", "lang", F.xxhash64("id").alias("hash")).join(sizes, "lang")
              .filter(F.col("hash") / 2.0**64 + 0.5 <= share).withColumn("rank", F.row_number().over(ranked))
              .filter(F.col("rank") <= per_language).select("id"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), max_texts=256):
                found = [x.tobytes() for x in profiles(block).astype(np.float16)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(found, pa.binary())], ["lang", "profile"])

    # At most per_language ids of each language: small enough to send to every task.
    sample = rows.join(F.broadcast(chosen), "id", "left_semi").select("lang", "text")
    sample = sample.mapInArrow(profile, "lang string, profile binary").toPandas()
    languages = tuple(sorted(set(sample["lang"])))
    if not languages:
        return LanguageModel((), *[np.zeros((0, 0))] * 4)
    x = np.stack([np.frombuffer(p, np.float16) for p in sample["profile"]]).astype(np.float32)
    codes = codewords(len(languages))
    y = codes[np.searchsorted(languages, sample["lang"])].astype(np.float32)
    size = np.bincount(np.searchsorted(languages, sample["lang"]))
    share = (1 / size[np.searchsorted(languages, sample["lang"])] / len(languages)).astype(np.float32)[:, None]
    weights, bias = np.zeros((N_GRAMS, CODE_BITS), np.float32), np.zeros(CODE_BITS, np.float32)
    ahead, ahead_bias = weights, bias
    for step in range(120):  # accelerated gradient descent on the logistic loss
        slope = -y * share / (1 + np.exp(y * (x @ ahead + ahead_bias)))
        new, new_bias = ahead - 4 * (x.T @ slope + 1e-5 * ahead), ahead_bias - 4 * slope.sum(0)
        ahead, ahead_bias = (b + step / (step + 3) * (b - a) for a, b in ((weights, new), (bias, new_bias)))
        weights, bias = new, new_bias
    right = (((x @ weights + bias) * y > 0) * share).sum(0)
    reliability = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, codes, weights, bias, reliability / reliability.sum() * CODE_BITS)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       min_lead: float = 0.2) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` of every whole text.

    ``score`` is the winner's share among all languages, from 0 to 1; a text is
    ``ambiguous`` if the winner leads the second by less than ``min_lead``. A null text,
    one without any letter, and every text if the model knows no language, gets ``und``,
    score 0 and is ambiguous. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for block in text_blocks(batch.column(1), max_texts=256):
                known = batch.column(2).slice(block.first, len(block)).to_numpy(zero_copy_only=False).astype(bool)
                best, score, lead = np.full(len(block), len(names) - 1), np.zeros(len(block)), np.zeros(len(block))
                if model.languages:
                    loss = model.losses(profiles(block))
                    share = np.exp(loss.min(1, keepdims=True) - loss)
                    share /= share.sum(1, keepdims=True)
                    ranked = np.sort(np.pad(share, ((0, 0), (1, 0))), axis=1)
                    best = np.where(known, loss.argmin(1), best)
                    score, lead = ranked[:, -1] * known, (ranked[:, -1] - ranked[:, -2]) * known
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(names[best], pa.string()),
                     pa.array(score, pa.float64()), pa.array(lead < min_lead)],
                    ["doc_id", "lang_pred", "score", "ambiguous"])

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
