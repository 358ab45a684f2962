"""Building blocks shared by the shop reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

# Order statuses that count as a sale in the different report families.
SETTLED = ("COMPLETED", "DELIVERED")
SHIPPED_OR_BETTER = ("DELIVERED", "SHIPPED", "COMPLETED")


ROWS_PER_TASK = 500_000


def spread(df: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """``df`` hash-partitioned by ``key``, about ``ROWS_PER_TASK`` rows at most to a partition.

    What a task then sorts or de-duplicates stays the same size however large
    the table is. Small tables are left to adaptive execution. ``rows`` is
    the most that ``df`` can hold, if known; else it is counted.
    """
    partitions = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)
    if partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(partitions, key)


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with repeated copies removed (rows equal in id are copies).

    The rows are hash-partitioned by ``order_id`` first: the de-duplication
    on (order_id, id) is then local, and a later join or grouping on
    ``order_id`` reuses the same partitioning instead of shuffling again.
    """
    return spread(order_items, "order_id").dropDuplicates(["order_id", "id"])


def durable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (eagerly) to the session's shared checkpoint folder, cutting its lineage.

    The folder is resolved as for every job that writes (see
    :func:`shoplens.session.checkpoint_root`), so operators work on a session
    that names it only in ``spark.checkpoint.dir``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The aggregate becomes one scalar subquery (its columns packed in a
    struct), computed once and read by every task: no join at all.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_scalars")).scalar()
    return df.withColumns({c: packed[c] for c in one_row.columns})


def status_in(col: Column, statuses, include_null: bool = False) -> Column:
    cond = col.isin(list(statuses))
    if include_null:
        cond = cond | col.isNull()
    return cond


def check_limit(limit: int | None) -> None:
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative: {limit}")


def top(df: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    """First ``limit`` rows in ``order`` (all rows when limit is None)."""
    check_limit(limit)
    ordered = df.orderBy(*order)
    return ordered if limit is None else ordered.limit(limit)
