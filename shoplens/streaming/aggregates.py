"""Streaming revenue per region and day, and transfer attempts per hour and status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTLED = ("COMPLETED", "DELIVERED")


def daily_region_revenue(orders: DataFrame, statuses=SETTLED) -> DataFrame:
    """Per region (NULL a group) and day of ``created_at``: all orders and settled revenue.

    Rows may come in any order and count however late they are: there is no
    watermark, and the state is one row per region and day. ``last_seen`` is
    the latest ``created_at`` of the group, from which :func:`final_before`
    tells which days are final.
    """
    revenue = F.when(F.col("status").isin(list(statuses)), F.col("total_amount"))
    return orders.groupBy("region", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.max("created_at").alias("last_seen"),
    )


def final_before(current: DataFrame, late_days: int = 10) -> dt.datetime | None:
    """Days that ended by this time are final: a row ``late_days`` after their end has been seen."""
    seen = current.agg(F.max("last_seen")).first()[0]
    return seen and seen - dt.timedelta(days=late_days)


def hourly_transfer_attempts(transfers: DataFrame) -> DataFrame:
    """Per tumbling hour of ``created_at`` and status: attempts and total amount.

    Every row counts, however late: there is no watermark, and the state is one row per hour and status.
    """
    return transfers.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("amount").cast("decimal(38,2)").alias("amount_total"),
    )


ORDER_REVENUE_STREAM_SQL = """
SELECT region, CAST(created_at AS DATE) AS day, count(*) AS orders,
       CAST(coalesce(sum(CASE WHEN status IN ('COMPLETED', 'DELIVERED') THEN total_amount END), 0) AS DECIMAL(38,2))
       AS revenue
FROM shop_orders GROUP BY 1, 2
"""

TRANSFER_INCIDENT_STREAM_SQL = """
SELECT date_trunc('hour', created_at) AS window_start, status, count(*) AS attempts,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
FROM transfers GROUP BY 1, 2
"""
