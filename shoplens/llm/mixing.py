"""Mix sources to target shares, all in built-in functions.

A source's share of the budget follows its weight, but no document is taken
more than ``epochs`` times; what a source cannot use goes to the others by
weight. Whole epochs come first. For the rest of the target, documents are
drawn without replacement by Efraimidis and Spirakis: each gets an exponential
key divided by its quality, and those with the smallest keys are taken until
their words fill the target. One more document, the one whose size fits
best, closes the gap that is left.

Keys come from hashes, so a rerun draws the same documents. Running sums split
a source over many tasks, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.admission import keyed_running_sum
from shoplens.operators.base import durable, with_scalars
from shoplens.operators.ordering import running_order


BROADCAST_SOURCES = 100_000  # tables of one row per source are broadcast up to this many rows


def word_count(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the weights in turn over the sources by code point, null last."""
    sources = running_order(docs.select("source").distinct(), [F.asc_nulls_last("source")], position="place")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return sources.select("source", F.get(cycle, (F.col("place") - 1) % len(weights)).alias("weight"))


def share_budget(sources: DataFrame, epochs: int = 3) -> DataFrame:
    """Number (``place``) sources with ``source_size`` and ``weight``, and share the sum of all sizes (``target``).

    Sources are filled by weight until one has ``epochs`` times its size. That
    happens in order of size over weight, so one running sum tells which
    sources are full when the budget is spent. A weight that is null or not
    positive gives a target of zero.
    """
    cap = F.col("source_size").cast("double") * epochs
    usable = sources.withColumns({"_cap": cap, "_weight": F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.lit(0.0))})
    usable = usable.withColumn("_cap", F.when(F.col("_weight") > 0, F.col("_cap")).otherwise(F.lit(0.0)))
    fill = F.when(F.col("_weight") > 0, F.col("_cap") / F.col("_weight")).otherwise(F.lit(0.0))
    ordered = running_order(
        usable.withColumn("_fill", fill), [F.asc("_fill"), F.asc_nulls_last("source")],
        {"_caps": F.col("_cap"), "_weights": F.col("_weight")}, position="place",
    )
    whole = usable.agg(F.sum("source_size").cast("double").alias("_budget"), F.sum("_weight").alias("_all"))
    ordered = with_scalars(ordered, whole)
    # Full if an even filling of this and all later sources would give it more than it can use.
    left, rest = F.col("_budget") - F.col("_caps") + F.col("_cap"), F.col("_all") - F.col("_weights") + F.col("_weight")
    ordered = durable(ordered.withColumn("_full", F.col("_cap") * rest <= F.col("_weight") * left))
    spent = ordered.where("_full").agg(
        F.coalesce(F.sum("_cap"), F.lit(0.0)).alias("_used"), F.coalesce(F.sum("_weight"), F.lit(0.0)).alias("_gone")
    )
    level = F.try_divide(F.col("_budget") - F.col("_used"), F.col("_all") - F.col("_gone"))
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(F.least("_cap", F.col("_weight") * level))
    return with_scalars(ordered, spent).select("source", "place", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, quality: DataFrame, epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words a mix of the size of all ``docs`` takes of each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has one row
    of ``source`` and ``weight`` per source; ``quality`` has ``doc_id`` and
    ``quality``, a positive number that scales a document's chance in a partial
    epoch. Other columns are ignored. Returns ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (both of the whole source) and ``taken``
    (words, repeats counted; a multiple of ``size`` and at most ``epochs``
    times it).

    A null text has no words; a null source is a source of its own; a source
    without a weight is not taken. Documents without a positive quality count
    as 1, those with several as their mean. Repeated rows are documents of
    their own. Empty tables give no rows.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_hash"))
    chances = quality.where("doc_id is not null and quality > 0").groupBy("doc_id").agg(F.avg("quality").alias("_quality"))
    uniform = (F.shiftrightunsigned("_hash", 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / F.coalesce("_quality", F.lit(1.0))
    sized = sized.join(chances, "doc_id", "left").select("doc_id", "source", "size", key.alias("_key"), "_hash")
    sized = durable(sized.withColumn("_row", F.monotonically_increasing_id()))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    whole = F.floor(F.try_divide("target", F.col("source_size"))).cast("long")
    targets = share_budget(sources, epochs).withColumn("_epochs", F.coalesce(whole, F.lit(0)))
    targets = durable(targets.withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")))

    few = targets.count() <= BROADCAST_SOURCES

    def per_source(table: DataFrame) -> DataFrame:
        # A source may hold most rows; a join that shuffles them by source is left to adaptive execution to split.
        return F.broadcast(table) if few else table

    same = F.col("source").eqNullSafe(F.col("_source"))
    keyed = sized.join(per_source(targets.withColumnRenamed("source", "_source")), same).withColumn("_order", F.struct("_key", "_hash", "_row"))
    keyed = keyed.drop("source", "_source", "_key", "_hash", "_row")
    drawn = keyed_running_sum(keyed, "place", "_order", F.col("size"), "_upto")
    drawn = drawn.withColumn("_drawn", F.col("_upto") <= F.col("_rest"))
    # The gap after the last document that fits whole, and the one document beyond it that comes nearest.
    filled = F.coalesce(F.max(F.when(F.col("_drawn"), F.col("_upto"))), F.lit(0))
    gaps = drawn.groupBy("place").agg((F.first("_rest") - filled).alias("_gap"))
    drawn = drawn.join(per_source(gaps), "place")
    miss = F.abs(F.col("size") - F.col("_gap"))
    closing = drawn.where(~F.col("_drawn") & (miss < F.col("_gap"))).groupBy("place").agg(
        F.min(F.struct(miss.alias("miss"), F.col("_upto").alias("upto"))).alias("_closing")
    )
    extra = F.col("_drawn") | F.coalesce(F.col("_upto") == F.col("_closing.upto"), F.lit(False))
    return drawn.join(per_source(closing), "place", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("_epochs") + extra.cast("long"))).alias("taken")
    )
