"""Document quality by a kernel classifier over a handful of text statistics.

Each text is measured once. Random Fourier features turn its statistics into a point
where plain ridge regression acts like one with a Gaussian kernel. The regression
needs only sums over the labelled rows (its normal equations), which every task adds up
for itself. Two halves are summed apart, so that each half can be scored by the other's
regression; an increasing curve fitted to those scores turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.scratch import stored
from workforce.llm.task_sums import array_cells, summed_cells
from workforce.llm.text_block import SpanHasher, TextBlock, text_blocks

FEATURES = 160
#: Width of the Gaussian kernel, in standard deviations of the statistics.
KERNEL_WIDTH = 4.0
RIDGE = 1e-2

STATISTICS = ("size", "word_length", "symbols", "exclamations", "stops", "capitals", "digits", "foreign", "line_words",
              "capital_words", "doubled_words", "distinct_words", "top_word")

#: Classes of bytes that are counted per text.
OTHER, SYMBOL, EXCLAMATION, STOP, CAPITAL, SMALL, DIGIT, FOREIGN, BREAK, SPACE = range(10)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, OTHER, np.int64)
    classes[128:] = FOREIGN
    for chars, name in (("#*$%&|<>=+~^_@/\\{}[]", SYMBOL), ("!?", EXCLAMATION), (".,;:", STOP), ("0123456789", DIGIT),
                        ("\n", BREAK), (" \t\r\v\f", SPACE)):
        classes[list(chars.encode())] = name
    classes[65:91], classes[97:123] = CAPITAL, SMALL
    return classes


BYTE_CLASSES = _byte_classes()


def statistics(block: TextBlock) -> np.ndarray:
    """One row of :data:`STATISTICS` per text, all zero for a text without words."""
    n = len(block)
    text = np.repeat(np.arange(n) * 10, np.diff(block.offsets))
    counts = np.bincount(text + BYTE_CLASSES[block.data], minlength=n * 10).reshape(n, 10).astype(float)
    starts, ends, first = block.words()
    words = np.diff(first).astype(float)
    owner = np.repeat(np.arange(n), np.diff(first))
    capital = np.bincount(owner, BYTE_CLASSES[block.data[starts]] == CAPITAL, n)
    hashes = SpanHasher(block.data)(starts, ends) if len(starts) else np.zeros(0, np.uint64)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    doubled = np.bincount(owner[same], minlength=n)
    # Words in order of text and hash: each run is one distinct word.
    order = np.lexsort((hashes, owner))
    new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]).astype(bool) | (np.diff(owner, prepend=-1) > 0))
    distinct = np.bincount(owner[new], minlength=n)
    top = np.zeros(n)
    np.maximum.at(top, owner[new], np.diff(new, append=len(order)))

    size, letters, w = np.diff(block.offsets) + 1.0, counts[:, CAPITAL] + counts[:, SMALL] + 1, np.maximum(words, 1)
    filled = counts[:, :BREAK].sum(1)
    found = np.column_stack([
        np.log(size), np.log1p(filled / w), np.sqrt(counts[:, SYMBOL] / size), np.sqrt(counts[:, EXCLAMATION] / size),
        np.sqrt(counts[:, STOP] / w), np.sqrt(counts[:, CAPITAL] / letters), np.sqrt(counts[:, DIGIT] / size),
        np.sqrt(counts[:, FOREIGN] / size), np.log(w / (counts[:, BREAK] + 1)), capital / w, np.sqrt(doubled / w),
        np.log1p(distinct) / np.log1p(w), np.sqrt(top / w)])
    return np.where(words[:, None] > 0, found, 0.0)


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, statistics`` of every whole text; other columns are ignored."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.array([x.tobytes() for x in statistics(block).astype(np.float32)], pa.binary())],
                    ["doc_id", "statistics"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(measure, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, statistics binary")


@dataclass(frozen=True)
class QualityModel:
    """A ridge score over random Fourier features, and the curve that makes it a probability."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def probabilities(self, measured: np.ndarray) -> np.ndarray:
        return np.interp(fourier_features(measured, self.mean, self.deviation) @ self.weights, *self.curve)


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, len(STATISTICS)).astype(float)


def fourier_features(measured: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Points whose inner products approximate a Gaussian kernel of the standardised statistics; the last is 1."""
    random = np.random.default_rng(11)
    waves = random.standard_normal((len(STATISTICS), FEATURES - 1)) / KERNEL_WIDTH
    shifts = random.uniform(0, 2 * np.pi, FEATURES - 1)
    x = np.clip((measured - mean) / deviation, -8, 8) @ waves + shifts
    return np.column_stack([np.sqrt(2 / (FEATURES - 1)) * np.cos(x), np.ones(len(x))])


def _solve(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from the summed products of features and labels; the constant is not held back."""
    n = max(sums[-2, -2], 1.0)
    hold = RIDGE * np.eye(FEATURES)
    hold[-1, -1] = 1e-9
    return np.linalg.solve(sums[:FEATURES, :FEATURES] / n + hold / np.sqrt(n), sums[:FEATURES, -1] / n)


def fit_quality(labelled: DataFrame, label_col: str = "quality") -> QualityModel:
    """Learn from all rows of ``labelled(doc_id, statistics, <label>)``, see :func:`measure_documents`.

    Labels are 0 or 1; rows without id or label are left out. Without any row left, every text gets 0.5.
    """
    rows = labelled.select("statistics", F.col(label_col).cast("double").alias("label"),
                           F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"), "doc_id").dropna()
    rows = stored(rows.drop("doc_id"), "quality-labels")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, len(STATISTICS)))
        for batch in batches:
            x = _rows(batch.column(0))
            total += np.stack([np.full(x.shape[1], len(x)), x.sum(0), (x * x).sum(0)])
        yield array_cells(total)

    count, mean, square = summed_cells(rows.mapInArrow(moments, "cell int, value double"), (3, len(STATISTICS)))
    if not count[0]:
        return QualityModel(mean, np.ones_like(mean), np.zeros(FEATURES), (np.zeros(1), np.full(1, 0.5)))
    mean, square = mean / count, square / count
    deviation = np.sqrt(np.maximum(square - mean * mean, 1e-6))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES + 1, FEATURES + 1))
        for batch in batches:
            x = np.column_stack([fourier_features(_rows(batch.column(0)), mean, deviation), batch.column(1).to_numpy()])
            half = batch.column(2).to_numpy()
            for i in (0, 1):
                total[i] += x[half == i].T @ x[half == i]
        yield array_cells(np.triu(total))

    sums = summed_cells(rows.mapInArrow(equations, "cell int, value double"), (2, FEATURES + 1, FEATURES + 1))
    sums += np.triu(sums, 1).transpose(0, 2, 1)
    other = [_solve(sums[1]), _solve(sums[0])]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = fourier_features(_rows(batch.column(0)), mean, deviation)
            found = np.where(batch.column(2).to_numpy() == 0, x @ other[0], x @ other[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(found, -1, 2).round(3)), batch.column(1)], ["score", "label"])

    # At most 3,001 different scores, whatever the number of rows.
    seen = rows.mapInArrow(scores, "score double, label double").groupBy("score").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="score", weightCol="weight").fit(seen)
    return QualityModel(mean, deviation, _solve(sums.sum(0)),
                        (curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)))


def score_quality(measured: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, predicted`` for :func:`measure_documents`: the chance of label 1, and 1 from ``threshold`` on.

    Null and empty texts, and those without words, all get the score of zero statistics.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.probabilities(_rows(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = measured.schema["doc_id"].dataType.simpleString()
    return measured.select("doc_id", "statistics").mapInArrow(predict, f"doc_id {kind}, score double, predicted int")
