"""Global order without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. For tables
that grow with the data (products, users) these helpers give the same
answers in parallel:

1. ``repartitionByRange`` on the full sort key splits the rows into
   contiguous key ranges (Spark samples the key to pick the bounds; a value
   shared by a third of the rows is still split because the sort key is
   unique). Their number follows the rows being ordered.
2. Each range sorts and numbers its rows where they are; only running sums
   need a window over the range, and with it a second shuffle.
3. One row per range (count and sums) is turned into offsets with a
   window over those few rows, broadcast back and added.

The numbered ranges are checkpointed (eagerly, to the session's checkpoint
folder) before both uses, so the offsets always match the rows.

Ties that carry meaning (``rank``, RANGE frames) are resolved on the
distinct sort values, which are again put in global order the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.base import durable

ROWS_PER_RANGE = 100_000
_ROW_BITS = 33  # monotonically_increasing_id: the partition's number above, the row's below


def range_count(df: DataFrame, partitions: int | None = None) -> int:
    """How many ranges to order ``df`` in, unless given: one per ``ROWS_PER_RANGE`` rows."""
    return partitions or max(1, -(-df.count() // ROWS_PER_RANGE))


def running_order(
    df: DataFrame,
    order: list[Column],
    sums: dict[str, Column] | None = None,
    partitions: int | None = None,
    position: str = "position",
    materialized: bool = False,
) -> DataFrame:
    """Add the 1-based global row number in ``order`` and inclusive running sums.

    ``order`` must be a total order (end it with a unique key). ``sums`` maps
    an output column name to the expression to accumulate. Sampling the
    range bounds runs the input's plan once more, so the input is
    checkpointed first unless the caller says it already is
    (``materialized``).
    """
    sums = sums or {}
    if not materialized:
        df = df.transform(durable)
    local = df.repartitionByRange(range_count(df, partitions), *order).sortWithinPartitions(*order)
    local = local.withColumn("_row", F.monotonically_increasing_id()).withColumns({
        "_range": F.shiftright("_row", _ROW_BITS).cast("int"),
        "_lpos": F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1,
    }).drop("_row")
    frame = Window.partitionBy("_range").orderBy("_lpos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.withColumns({f"_l_{name}": F.sum(expr).over(frame) for name, expr in sums.items()})
    # Range bounds come from a sample whose result depends on the order in
    # which shuffled rows arrive; two executions could cut the ranges
    # differently. The per-range totals and the rows read one checkpointed
    # copy, so they always agree.
    local = local.transform(durable)
    per_range = local.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(expr).alias(f"_s_{name}") for name, expr in sums.items()]
    )
    # One row per range: a plain window is fine here.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.sum(f"_s_{name}").over(before).alias(f"_o_{name}") for name in sums],
    )
    out = local.join(F.broadcast(offsets), "_range").withColumn(position, F.col("_lpos") + F.col("_off"))
    for name in sums:
        out = out.withColumn(name, F.coalesce(F.col(f"_o_{name}"), F.lit(0)) + F.col(f"_l_{name}"))
    return out.drop("_range", "_lpos", "_off", *[f"_l_{n_}" for n_ in sums], *[f"_o_{n_}" for n_ in sums])


def rank_by_value(
    df: DataFrame,
    value: str,
    descending: bool = True,
    sums: dict[str, Column] | None = None,
    partitions: int | None = None,
    rank: str = "rank",
    materialized: bool = False,
) -> DataFrame:
    """Add ``rank`` (ties share, gaps after) by ``value`` and RANGE running sums.

    A RANGE running sum covers every row whose value sorts at or before this
    one, so tied rows share it. Both are computed on the distinct values
    (grouped with map-side combining, so a hot value costs nothing extra),
    put in global order with :func:`running_order`, and joined back.
    ``materialized`` says ``df`` is already checkpointed, so the distinct
    values are cheap to compute again and need no checkpoint of their own.
    """
    sums = sums or {}
    vals = df.groupBy(value).agg(
        F.count(F.lit(1)).alias("_ties"), *[F.sum(expr).alias(f"_t_{name}") for name, expr in sums.items()]
    )
    key = F.col(value).desc() if descending else F.col(value).asc()
    ordered = running_order(
        vals,
        [key],
        {"_upto": F.col("_ties"), **{name: F.col(f"_t_{name}") for name in sums}},
        partitions,
        position="_vpos",
        materialized=materialized,
    )
    ranks = ordered.select(
        F.col(value).alias("_v"),
        (F.col("_upto") - F.col("_ties") + 1).cast("int").alias(rank),
        *[F.col(name) for name in sums],
    )
    # NULL values rank as one group (eqNullSafe keeps them joined).
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_v")), "inner").drop("_v")


def ntile_of(position: Column, total: Column, n: int) -> Column:
    """``ntile(n)`` from a 1-based position and the total count (earlier buckets larger)."""
    base = F.floor(total / n)
    extra = total - base * n  # the first `extra` buckets hold base + 1 rows
    big = (base + 1) * extra
    return F.when(position <= big, F.floor((position - 1) / (base + 1)) + 1).otherwise(
        extra + F.floor((position - 1 - big) / F.greatest(base, F.lit(1))) + 1
    ).cast("int")


def percent_rank_of(rank: Column, total: Column) -> Column:
    """``percent_rank`` from a rank and the total count."""
    return F.when(total > 1, (rank - 1) / (total - 1)).otherwise(F.lit(0.0)).cast("double")
