"""The quality classifier by its held-out accuracy, and on odd texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from workforce.llm import quality_classifier as qc
from workforce.llm.jobs import quality
from workforce.llm.text_block import text_blocks


def test_held_out_documents(spark, sf001):
    found = quality(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.filter("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.8
    assert good.score.mean() > bad.score.mean() + 0.6


def test_statistics_of_one_text():
    text = "Ab ab ab\n12 #!"
    block = next(text_blocks(pa.array([None, text, " \n"])))
    found = qc.statistics(block)
    assert (found[[0, 2]] == 0).all()
    row = dict(zip(qc.STATISTICS, found[1]))
    assert np.isclose(row["size"], np.log(15)) and np.isclose(row["line_words"], np.log(5 / 2))
    assert np.isclose(row["capital_words"], 1 / 5) and np.isclose(row["doubled_words"], np.sqrt(1 / 5))
    assert np.isclose(row["top_word"], np.sqrt(2 / 5)) and np.isclose(row["distinct_words"], np.log(5) / np.log(6))
    assert np.isclose(row["digits"], np.sqrt(2 / 15)) and np.isclose(row["symbols"], np.sqrt(1 / 15))


def test_odd_documents(spark, odd_docs, no_docs):
    measured = qc.measure_documents(odd_docs)
    labelled = measured.selectExpr("doc_id", "statistics", "if(doc_id = 3, null, doc_id % 2) as quality")
    found = qc.score_quality(measured, qc.fit_quality(labelled)).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id < 3}) == 1  # texts without words
    unlabelled = qc.fit_quality(labelled.limit(0))
    assert {(r.score, r.predicted) for r in qc.score_quality(measured, unlabelled).collect()} == {(0.5, 1)}
    assert qc.score_quality(qc.measure_documents(no_docs), unlabelled).count() == 0
    alike = qc.fit_quality(labelled.selectExpr("doc_id", "statistics", "1 as quality"))
    assert {r.predicted for r in qc.score_quality(measured, alike).collect()} == {1}
