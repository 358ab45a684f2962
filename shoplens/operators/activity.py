"""One activity timeline per customer from orders, reviews and promotion uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_of_ts, day_start
from shoplens.functions.numeric import WIDE_MONEY


def user_activity(orders: DataFrame, reviews: DataFrame, from_date="2024-10-01", limit: int = 20,
                  as_of="2025-01-01", user_ids: DataFrame | None = None, compat: bool = False) -> DataFrame:
    """The latest ``limit`` ORDER, REVIEW and PROMOTION events per user in [from_date, as_of).

    ORDER rows carry the order amount and status, REVIEW rows the rating,
    PROMOTION rows (orders with a promo code) the discount. Ties order by
    activity type, then source id. The per-user row-number filter lets Spark
    keep only the top rows per user before the shuffle, so a very active
    user is trimmed map-side. ``user_ids`` optionally restricts the users.

    ``compat=True`` gives the legacy results of this report: instead
    of reading reviews and promotion uses, every user with an order in the
    window gets one REVIEW and one PROMOTION placeholder row stamped
    ``as_of``, with no source, value or status.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative: {limit}")
    lo, hi = day_start(from_date), as_of_ts(as_of)
    o = orders.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    order_rows = o.select(
        "user_id",
        F.lit("ORDER").alias("activity_type"),
        F.col("id").alias("source_id"),
        F.col("created_at").alias("activity_time"),
        F.col("total_amount").cast(WIDE_MONEY).alias("value"),
        "status",
        F.format_string("Order %d", F.col("id")).alias("description"),
    )
    promo_rows = o.filter(F.col("promo_code").isNotNull()).select(
        "user_id",
        F.lit("PROMOTION").alias("activity_type"),
        F.col("id").alias("source_id"),
        F.col("created_at").alias("activity_time"),
        F.col("discount_applied").cast(WIDE_MONEY).alias("value"),
        F.lit(None).cast("string").alias("status"),
        F.format_string("Promotion %s on order %d", F.col("promo_code"), F.col("id")).alias("description"),
    )
    review_rows = reviews.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi)).select(
        "user_id",
        F.lit("REVIEW").alias("activity_type"),
        F.col("id").alias("source_id"),
        F.col("created_at").alias("activity_time"),
        F.col("rating").cast(WIDE_MONEY).alias("value"),
        F.lit(None).cast("string").alias("status"),
        F.format_string("Review of product %d", F.col("product_id")).alias("description"),
    )
    if compat:
        buyers = o.select("user_id").distinct()
        review_rows, promo_rows = (
            buyers.select(
                "user_id",
                F.lit(kind).alias("activity_type"),
                F.lit(None).cast("bigint").alias("source_id"),
                hi.alias("activity_time"),
                F.lit(None).cast(WIDE_MONEY).alias("value"),
                F.lit(None).cast("string").alias("status"),
                F.lit(kind.title()).alias("description"),
            )
            for kind in ("REVIEW", "PROMOTION")
        )
    events = order_rows.unionByName(review_rows).unionByName(promo_rows)
    if user_ids is not None:
        events = events.join(user_ids.select("user_id"), "user_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy(
        F.col("activity_time").desc(), F.col("activity_type").asc(), F.col("source_id").asc()
    )
    return (
        events.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= limit)
        .select("user_id", "activity_type", "source_id", "activity_time", "value", "status")
    )


USER_ACTIVITY_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE created_at >= TIMESTAMP '2024-10-01' AND created_at < TIMESTAMP '2025-01-01'),
e AS (
  SELECT user_id, 'ORDER' AS activity_type, id AS source_id, created_at AS activity_time,
         total_amount::DECIMAL(38,2) AS value, status FROM o
  UNION ALL
  SELECT user_id, 'REVIEW', id, created_at, rating::DECIMAL(38,2), NULL FROM reviews
  WHERE created_at >= TIMESTAMP '2024-10-01' AND created_at < TIMESTAMP '2025-01-01'
  UNION ALL
  SELECT user_id, 'PROMOTION', id, created_at, discount_applied::DECIMAL(38,2), NULL FROM o WHERE promo_code IS NOT NULL)
SELECT user_id, activity_type, source_id, activity_time, value, status FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY activity_time DESC, activity_type, source_id) AS rn FROM e)
WHERE rn <= 20
"""
