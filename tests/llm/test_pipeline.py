"""The corpus pipeline from raw documents to token ids."""

from __future__ import annotations

import corpus_pipeline
from workforce.llm.scratch import stored


def test_every_stage_keeps_the_columns_and_the_last_gives_ids(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), name)
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert ids.columns == ["doc_id", "ids"] and ids.count() == sizes[-1]
