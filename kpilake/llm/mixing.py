"""Mixing sources to target weights by Poisson replication.

A source whose share of the text should grow by a factor r is repeated r times on average: each of its
documents occurs K times, K drawn from the Poisson distribution with mean r. The draw inverts the
distribution at a hash of the document, so a rerun gives the same mix, and rates below one thin a
source out by the same rule. The copies are then put in one random order over all partitions.

Only DataFrame expressions run here. What is joined back to the documents is one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpilake.llm.shared import stored, whole_text

LARGEST_STEP = 8.0  # a higher rate is the sum of several draws of at most this mean
STEP_TERMS = 64  # P(K > 64) is below 1e-30 at mean 8


def smoothed_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight): each source's characters to ``power``, which lifts small sources and damps large ones."""
    size = docs.groupBy("source").agg(F.sum(F.length(whole_text())).alias("size"))
    return size.select("source", F.pow("size", F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, total: float = 1.0) -> DataFrame:
    """(source, rate): how often a source's documents must occur for it to take its share of the characters.

    ``total`` is the size of the mix as a multiple of the size of the named sources together. Null or
    negative weights count as zero; an empty source or zero weights throughout give rate 0.
    """
    size = docs.groupBy("source").agg(F.sum(F.length(whole_text())).cast("double").alias("size"))
    weight = weights.groupBy("source").agg(F.greatest(F.coalesce(F.sum("weight"), F.lit(0.0)), F.lit(0.0)).alias("weight"))
    known = size.alias("s").join(weight.alias("w"), F.expr("s.source <=> w.source")).select("s.source", "size", "weight")
    whole = known.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.try_divide(F.col("weight") * F.col("all_size") * total, F.col("all_weight") * F.col("size"))
    return known.join(F.broadcast(whole)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _poisson_table(mean: Column) -> Column:
    """P(K <= k) for k = 0, 1, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))

    def add(done: Column, k: Column) -> Column:
        p = done["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(done["upto"], F.array(F.element_at(done["upto"], -1) + p)).alias("upto"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEP_TERMS)), start, add, lambda done: done["upto"])


def mix_sources(docs: DataFrame, weights: DataFrame, total: float = 1.0, seed: int = 0) -> DataFrame:
    """The documents repeated or thinned out to the target ``weights`` (source, weight), in random order.

    Returns the columns of ``docs`` and ``copy_no``, 1 for a document's first copy; a column of that name in
    ``docs`` is replaced. A source without a weight is left out; a null source is a source of its own.
    Null text counts as empty and weighs nothing, but is repeated like the rest of its source. Rows equal
    in id and text get the same number of copies.
    """
    rates = repetition_rates(docs, weights, total)
    steps = F.greatest(F.ceil(F.col("rate") / LARGEST_STEP), F.lit(1)).cast("int")
    rates = stored(rates.select("source", "rate", steps.alias("steps")), "rates")
    rates = rates.select("source", "steps", _poisson_table(F.col("rate") / F.col("steps")).alias("upto"))

    kept = [c for c in docs.columns if c.lower() != "copy_no"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"))
    key = F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))
    rows = rows.select("doc", key.alias("key"))

    def draw(step: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.col("key"), step), 11) * 2.0**-53
        return F.size(F.filter("upto", lambda p: p <= uniform))

    times = F.aggregate(F.sequence(F.lit(1), F.col("steps")), F.lit(0), lambda n, step: n + draw(step))
    drawn = rows.join(rates, F.expr("doc.source <=> source")).select("doc", "key", times.alias("times"))
    copies = drawn.where("times > 0").select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy_no"))
    return copies.orderBy(F.xxhash64("key", "copy_no")).select("doc.*", "copy_no")
