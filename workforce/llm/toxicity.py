"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits written for letters
become the letters they stand for. One Aho-Corasick automaton then finds all lexicon
words of a text in a single pass, leaving out those inside an exception phrase. The sum
of their weights, alone and by the text's length, gives the score.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that stand for a Latin letter: Cyrillic and Greek look-alikes, digits, signs.
LOOK_ALIKES = {
    "a": "а" "α" "4" "@", "b": "в" "β", "c": "с", "e": "е" "ε" "3", "h": "н", "i": "і" "ι" "1", "j": "ј", "k": "к" "κ",
    "m": "м", "n": "η", "o": "о" "ο" "0", "p": "р" "ρ", "s": "ѕ" "5" "$", "t": "т" "τ" "7", "u": "υ", "v": "ν", "x": "х" "χ",
    "y": "у",
}
#: Harmless phrases that hold a word which is abusive elsewhere.
EXCEPTIONS = ("clown fish", "class clown", "idiot proof", "trash can", "trash bin", "pond scum")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of folded words; ``P(toxic)`` is the logistic function of ``coefficients @ features``."""

    lexicon: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: np.ndarray


def folded(text: Column) -> Column:
    """Words of folded letters, each with one space on both sides; a null text has none."""
    pairs = [(x, letter) for letter, alike in LOOK_ALIKES.items() for x in alike]
    plain = F.translate(F.lower(text), "".join(a for a, _ in pairs), "".join(b for _, b in pairs))
    return F.concat(F.lit(" "), F.regexp_replace(F.coalesce(plain, F.lit("")), r"[^\p{L}]+", " "), F.lit(" "))


def _features(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Per folded text: 1, the weight of its lexicon words, and that by its number of words."""
    import ahocorasick

    finder = ahocorasick.Automaton()
    for word, weight in model.lexicon.items():
        finder.add_word(f" {word} ", (len(word), weight))
    for phrase in model.exceptions:
        finder.add_word(f" {phrase} ", (len(phrase), None))
    finder.make_automaton()
    rows = []
    for text in texts.to_pylist():
        found = [(end - size, end, weight) for end, (size, weight) in finder.iter(text)] if len(finder) else []
        spared = sorted((a, b) for a, b, weight in found if weight is None)
        starts, reach = [a for a, _ in spared], list(accumulate((b for _, b in spared), max))
        # A word is spared if a phrase that starts before it ends behind it.
        total = sum(weight for a, b, weight in found if weight is not None
                    and not (spared and (i := bisect_right(starts, a)) and reach[i - 1] >= b))
        rows.append((1.0, np.log1p(total), np.log1p(total / (text.count(" ") + 10) * 100)))
    return np.array(rows).reshape(-1, 3)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - 1e-2 * w)
    return w


def fit_toxicity(labelled: DataFrame, max_documents: int = 20_000, min_contexts: int = 5, max_words: int = 100_000,
                 exceptions: tuple[str, ...] = EXCEPTIONS, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn the lexicon and the score from at most ``max_documents`` labelled rows, chosen by a hash of their ids.

    A word enters the lexicon if it stands in at least ``min_contexts`` different
    contexts (the words beside it) of toxic texts and seldom in others. Counting contexts
    keeps copies of one toxic text from making all its words suspicious. The lexicon is sent to every
    task, so it holds the ``max_words`` most telling words at most. Rows without id or
    label are left out; without any toxic row the lexicon is empty.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"),
                           F.col(text_col).alias("text")).dropna(subset=["id", "toxic"])
    # Bounded by max_documents: small enough to send to every task.
    chosen = F.broadcast(rows.select("id").orderBy(F.xxhash64("id"), "id").limit(max_documents))
    rows = rows.join(chosen, "id", "left_semi").select("toxic", folded(F.col("text")).alias("text")).persist()
    words = F.split(F.btrim("text"), " ")
    around = F.transform("words", lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("context")))
    contexts = (rows.withColumn("words", words).select("toxic", F.explode(around).alias("x"))
                .select("toxic", "x.word", "x.context").distinct())
    counts = contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    # Lower end of the toxic share's confidence interval, against the share of all texts.
    p, n = F.col("toxic") / F.col("all"), F.col("all")
    low = (p + 2 / n - 2 * F.sqrt(p * (1 - p) / n + 1 / (n * n))) / (1 + 4 / n)
    words = (counts.filter((F.col("toxic") >= min_contexts) & (F.length("word") > 2))
             .select("word", low.alias("low")).filter(F.col("low") > max(0.35, min(2 * share, 0.9)))
             .orderBy(F.desc("low"), "word").limit(max_words).collect())
    lexicon = {r.word: float(np.log(r.low / max(share, 1e-3)) + 1) for r in words}
    model = ToxicityModel(lexicon, exceptions, np.zeros(3))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _features(model, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x[:, 1]), pa.array(x[:, 2])], ["toxic", "a", "b"])

    sample = rows.mapInArrow(measure, "toxic int, a double, b double").toPandas()
    rows.unpersist()
    x = np.column_stack([np.ones(len(sample)), sample["a"], sample["b"]])
    return ToxicityModel(lexicon, exceptions, _fit_logistic(x, sample["toxic"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` of every whole text: the chance that it is toxic, and 1 from ``threshold`` on.

    Null and empty texts get the score of a text without lexicon words. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = 1 / (1 + np.exp(-np.clip(_features(model, batch.column(1)) @ model.coefficients, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("doc_id"), folded(F.col(text_col).cast("string")).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
