"""Approximate aggregates for dashboards over very large order tables.

Distinct counts use HyperLogLog++ sketches and quantiles the Greenwald-Khanna
summary behind ``percentile_approx``. Both merge partial sketches built on
the map side, so memory per group is fixed whatever the group's size, and
a region holding a third of all orders costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region (NULL a group) and month of ``created_at``: exact orders, estimated distinct buyers.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps a group
    with many buyers within 5% with overwhelming probability, and small
    groups are counted nearly exactly by the sketch's sparse mode.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    return orders.groupBy("region", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("user_id", rsd=rsd).alias("buyers_estimate"),
    )


def approx_order_value_quantiles(orders: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per region (NULL a group): exact count and approximate quantiles of ``total_amount``.

    Each estimate is a stored value whose rank is within ``count / accuracy``
    of the exact rank.
    """
    money = dict(orders.dtypes).get("total_amount", "decimal(18,2)")
    valued = orders.filter(F.col("total_amount").isNotNull())
    est = F.percentile_approx("total_amount", list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    agg = valued.groupBy("region").agg(F.count(F.lit(1)).alias("orders"), est.alias("_q"))
    return agg.select("region", "orders", *[F.col("_q")[i].cast(money).alias(n) for i, n in enumerate(names)])
