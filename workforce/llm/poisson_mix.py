"""Mixing sources to target weights by Poisson replication.

A source whose share should grow or shrink gets a mean repetition rate. Each of
its documents draws a count from the Poisson distribution with that mean by
inverting the distribution at a number hashed from its id and a seed, so a rerun
draws the same counts. The copies are then shuffled over the whole output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.scratch import stored

#: Target share of a source grows with its size to this power, if no weights are given.
SIZE_POWER = 0.7


def poisson_cdf(rate: float) -> list[float]:
    """P(count <= 0), P(count <= 1), ... until the rest is below double precision."""
    if not rate > 0:
        return [1.0]
    counts = np.arange(int(rate + 12 * np.sqrt(rate) + 40))
    log_factorials = np.concatenate([[0.0], np.cumsum(np.log(counts[1:]))])
    cdf = np.cumsum(np.exp(counts * np.log(rate) - rate - log_factorials))
    return cdf[: int(np.searchsorted(cdf, 1 - 1e-15)) + 1].tolist()


def repetition_rates(docs: DataFrame, source_col: str = "source", weights: DataFrame | None = None,
                     size_power: float = SIZE_POWER, size_factor: float = 1.0) -> DataFrame:
    """``source, rate``: how often a document of each source should occur on average.

    ``weights`` has columns ``source, weight``, each source once; a source without a
    weight, or with a null or negative one, gets 0. Without ``weights`` a source
    weighs its number of documents to ``size_power``. The mix has ``size_factor``
    times as many documents as the input. A null source is a source of its own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(float(size_power))))
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").withColumn(
            "weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    sizes = stored(sizes.select("source", "size", "weight"), "source-sizes")
    total = sizes.agg(F.sum("size").alias("documents"), F.sum("weight").alias("weights")).first()
    per_weight = size_factor * total.documents / total.weights if total.weights else 0.0
    return sizes.select("source", (F.col("weight") * per_weight / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size_power: float = SIZE_POWER,
                size_factor: float = 1.0, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source", copy_col: str | None = None) -> DataFrame:
    """The documents repeated towards target weights, in random order.

    Rates come from :func:`repetition_rates`. All columns stay as they are;
    ``copy_col`` names a column to add (or replace) with the copy's number from 1.
    Documents that draw zero leave the mix. Rows that repeat one id draw the same
    count, and so do all rows without an id. Texts may be null. An empty table
    gives an empty one.
    """
    @F.pandas_udf("array<double>")
    def cdf(rates: pd.Series) -> pd.Series:
        return rates.map(poisson_cdf)

    rates = repetition_rates(docs, source_col, weights, size_power, size_factor)
    rates = stored(rates.select(F.col("source").alias("mixed_source"), cdf("rate").alias("cdf")), "mix-rates")
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id")), 11) * F.lit(2.0 ** -53)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    drawn = (rows.join(rates, F.col("source").eqNullSafe(F.col("mixed_source")))
             .withColumn("chance", chance)
             .withColumn("copies", F.size(F.filter("cdf", lambda p: p <= F.col("chance")))))
    copies = drawn.filter("copies > 0").select(
        "row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col("id"), F.col("copy"))
    mixed = copies.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    own = [F.col("row")[c].alias(c) for c in docs.columns if c != copy_col]
    return mixed.select(*own, *([F.col("copy").alias(copy_col)] if copy_col else []))
