"""Ordered admission: accept requests for a limited resource in sequence.

For one resource (a product's stock, an account's balance) requests are
taken in ``seq`` order and each is accepted when it fits what is left. A
running sum is not enough: with stock 5 and requests 4, 3, 1 the third one
still fits after the second was refused.

The serial rule is computed in phases, each from running sums over the
undecided requests of each key. A phase starts with some room left and ends
at the later of two places, both of which follow from those sums:

* The first request at which the sum of all requests exceeds the room. All
  before it fit, and it is refused.
* The first place where less than half the room is left. Until then every
  request of at most half the room fits, so these need only a running sum of
  their own; a larger one is accepted if it fits beside them, which ends the
  phase, and refused if not.

The room of every key thus at least halves in each phase, however its requests
alternate, so there are no more phases than the largest capacity has bits. What
exceeds the new room is refused at once; the rest waits for the next phase.
The running sums split a hot key across range partitions (see
:func:`keyed_running_sums`), so a key holding a third of all requests is not
computed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.base import durable
from shoplens.operators.ordering import ROWS_PER_RANGE, range_count


def keyed_running_sums(
    df: DataFrame, key: str, order: str, values: dict[str, Column], partitions: int | None = None, how: str = "sum"
) -> DataFrame:
    """Add the inclusive running sum (or max, ``how="max"``) of each of ``values`` per ``key`` in ``order``.

    ``(key, order)`` must be unique. Rows are range-partitioned on
    ``(key, order)``, so a hot key is spread over several ranges. Each range
    aggregates locally; a key that spans ranges gets the totals of its
    earlier ranges added. Only keys cut by a range bound span ranges, at most
    one per bound, so that offset table has fewer than two rows per range
    and is broadcast. The local results are checkpointed (eagerly) to
    the session's checkpoint folder.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"how must be 'sum' or 'max': {how}")
    agg = F.sum if how == "sum" else F.max
    parted = df.repartitionByRange(range_count(df, partitions), F.col(key), F.col(order)).withColumn("_range", F.spark_partition_id())
    local_w = (
        Window.partitionBy("_range", key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Range bounds come from a sample of shuffled rows, whose order is not
    # fixed, so a recomputed branch could cut the ranges elsewhere. Both
    # uses below read one checkpointed copy instead.
    local = parted.withColumns({f"_v_{c}": v for c, v in values.items()})
    local = local.withColumns({f"_l_{c}": agg(f"_v_{c}").over(local_w) for c in values}).transform(durable)
    per_range = local.groupBy(key, "_range").agg(*[agg(f"_v_{c}").alias(f"_r_{c}") for c in values])
    spanning = per_range.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.join(spanning, key, "left_semi").select(
        key, "_range", *[agg(f"_r_{c}").over(before).alias(f"_o_{c}") for c in values]
    )
    joined = local.join(F.broadcast(offsets), [key, "_range"], "left")
    totals = {
        c: F.col(f"_l_{c}") + F.coalesce(F.col(f"_o_{c}"), F.lit(0)) if how == "sum" else F.greatest(f"_l_{c}", f"_o_{c}")
        for c in values
    }
    return joined.withColumns(totals).drop("_range", *[f"{p}{c}" for c in values for p in ("_v_", "_l_", "_o_")])


def keyed_running_sum(
    df: DataFrame, key: str, order: str, value: Column, out: str, partitions: int | None = None, how: str = "sum"
) -> DataFrame:
    """Add ``out``: the running sum of one value (see :func:`keyed_running_sums`)."""
    return keyed_running_sums(df, key, order, {out: value}, partitions, how)


def admit_in_order(
    requests: DataFrame,
    key: str,
    seq: str,
    amount: str,
    capacity: str,
    partitions: int | None = None,
    left_column: str | None = None,
) -> DataFrame:
    """Add ``admitted`` to each request, as serial execution per key decides it.

    ``requests`` has one row per request with a unique ``seq`` per key, the
    requested ``amount`` and the key's starting ``capacity`` (the same on
    every row of a key). A request is admitted when ``0 < amount <= left``,
    where ``left`` is the capacity minus the amounts admitted before it. A
    NULL capacity or amount is never admitted. ``left_column`` adds the
    capacity left after each request (see :func:`left_after`).
    """
    cols = requests.columns
    base = durable(requests.withColumn("_room", F.col(capacity)))
    possible = F.coalesce((F.col(amount) > 0) & (F.col(amount) <= F.col("_room")), F.lit(False))
    decided = base.filter(~possible).withColumn("admitted", F.lit(False))
    pending = base.filter(possible)
    large = F.col(amount) > F.col("_room") - F.col(amount)  # over half the room
    while rows := pending.count():
        sums = {"_all": F.col(amount), "_small": F.when(large, 0).otherwise(F.col(amount))}
        summed = keyed_running_sums(pending, key, seq, sums, partitions or -(-rows // ROWS_PER_RANGE))
        with_it = F.col("_small") + F.when(large, F.col(amount)).otherwise(F.lit(0))
        halved = F.when(large, with_it <= F.col("_room")).otherwise(F.col("_small") > F.col("_room") - F.col("_small"))
        place = F.col(seq).alias("at")
        ends = summed.groupBy(key).agg(
            F.min(F.when(F.col("_all") > F.col("_room"), F.struct(place, (F.col("_all") - F.col(amount)).alias("used")))).alias("_over"),
            F.min(F.when(halved, F.struct(place, with_it.alias("used")))).alias("_half"),
        )
        # Without an excess everything fits; without a halving the second rule decides every request.
        prefix = F.col("_over").isNull() | F.coalesce(F.col("_over.at") > F.col("_half.at"), F.lit(False))
        end = F.when(prefix, F.col("_over")).otherwise(F.col("_half"))
        left = F.col("_room") - F.col("_end.used")
        marked = summed.join(ends.select(key, prefix.alias("_prefix"), end.alias("_end")), key).withColumn(
            "_state",
            F.when(F.col("_end").isNull() | (F.col(seq) < F.col("_end.at")), F.when(F.col("_prefix") | ~large, "ADMIT").otherwise("REFUSE"))
            .when(F.col(seq) == F.col("_end.at"), F.when(F.col("_prefix"), "REFUSE").otherwise("ADMIT"))
            .when(F.col(amount) > left, "REFUSE")
            .otherwise("OPEN"),
        ).withColumn("_room", F.when(F.col("_state") == "OPEN", left).otherwise(F.col("_room")))
        marked = marked.drop("_all", "_small", "_prefix", "_end").transform(durable)
        done = marked.filter(F.col("_state") != "OPEN").withColumn("admitted", F.col("_state") == "ADMIT")
        decided = decided.unionByName(done.drop("_state"))
        pending = marked.filter(F.col("_state") == "OPEN").drop("_state")
    decided = decided.select(*cols, "admitted")
    if left_column is None:
        return decided
    return left_after(decided, key, seq, amount, capacity, out=left_column, partitions=partitions)


def left_after(
    decided: DataFrame, key: str, seq: str, amount: str, capacity: str, out: str = "left_after",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the capacity left after each request (admitted ones subtract)."""
    used = F.when(F.col("admitted"), F.col(amount)).otherwise(F.lit(0))
    summed = keyed_running_sum(decided, key, seq, used, "_used", partitions)
    return summed.withColumn(out, F.col(capacity) - F.col("_used")).drop("_used")
