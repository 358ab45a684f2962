"""Customer value segments and recency classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_of_ts, to_datetime
from shoplens.functions.numeric import WIDE_MONEY, mean_half_up, ratio_half_up
from shoplens.operators.base import SETTLED


def customer_segments(
    users: DataFrame,
    orders: DataFrame,
    as_of="2025-01-01",
    statuses=SETTLED,
    active_days: int = 30,
    at_risk_days: int = 90,
) -> DataFrame:
    """Customers by value segment and recency.

    A user is joined to its orders; an order counts when its status is one of
    ``statuses`` or NULL and it was created before ``as_of``. Users without
    any order stay with zeros; users whose orders all fail the filter drop
    out. Segment, first match: VIP (>= 10 orders, >= 50,000), PREMIUM (>= 5,
    >= 20,000), REGULAR (>= 2, >= 5,000), NEW (>= 1), INACTIVE. Recency by the
    last order day: within ``active_days`` ACTIVE, within ``at_risk_days``
    AT_RISK, else CHURNED.
    """
    cutoff = as_of_ts(as_of)
    as_of_day = F.lit(to_datetime(as_of).date())
    counts = (F.col("status").isin(list(statuses)) | F.col("status").isNull()) & (F.col("created_at") < cutoff)
    # One pass over orders per user: all orders, and those that count.
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("any_orders"),
        F.count(F.when(counts, F.lit(1))).alias("orders"),
        F.sum(F.when(counts, F.col("total_amount"))).alias("spend_sum"),
        F.count(F.when(counts, F.col("total_amount"))).alias("amounts"),
        F.max(F.when(counts, F.coalesce(F.col("order_date"), F.to_date("created_at")))).alias("last_day"),
    )
    metrics = (
        users.select(F.col("id").alias("user_id"))
        .join(per_user, "user_id", "left")
        .filter(F.col("any_orders").isNull() | (F.col("orders") > 0))
        .select(
            "user_id",
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce(F.col("spend_sum"), F.lit(0)).cast(WIDE_MONEY).alias("spend"),
            # Per-user mean order at full precision; users without orders count as 0.
            F.coalesce(
                (F.col("spend_sum") / F.col("amounts")).cast("decimal(38,12)"), F.lit(0).cast("decimal(38,12)")
            ).alias("mean_order"),
            "last_day",
        )
    )
    age = F.date_diff(as_of_day, F.col("last_day"))
    classed = metrics.select(
        F.when((F.col("orders") >= 10) & (F.col("spend") >= 50000), "VIP")
        .when((F.col("orders") >= 5) & (F.col("spend") >= 20000), "PREMIUM")
        .when((F.col("orders") >= 2) & (F.col("spend") >= 5000), "REGULAR")
        .when(F.col("orders") >= 1, "NEW")
        .otherwise("INACTIVE")
        .alias("segment"),
        F.when(age <= active_days, "ACTIVE").when(age <= at_risk_days, "AT_RISK").otherwise("CHURNED").alias("activity"),
        "spend",
        "mean_order",
    )
    groups = classed.groupBy("segment", "activity").agg(
        F.count(F.lit(1)).alias("customers_count"),
        F.sum("spend").alias("revenue"),
        F.sum("mean_order").alias("mean_order_sum"),
    )
    # At most 5 x 3 groups: the grand total is a window over those few rows,
    # so the orders are read and aggregated once.
    groups = groups.withColumn("all_revenue", F.sum("revenue").over(Window.partitionBy()))
    return groups.select(
        "segment",
        "activity",
        "customers_count",
        mean_half_up(F.col("revenue"), F.col("customers_count")).alias("avg_total_spent"),
        mean_half_up(F.col("mean_order_sum"), F.col("customers_count")).alias("avg_order_value"),
        F.col("revenue").cast(WIDE_MONEY).alias("segment_revenue"),
        ratio_half_up(F.col("revenue"), F.col("all_revenue"), 2, factor=100).alias("revenue_share_percent"),
    )


CUSTOMER_SEGMENTS_SQL = """
WITH counted AS (
  SELECT * FROM shop_orders
  WHERE (status IN ('COMPLETED','DELIVERED') OR status IS NULL) AND created_at < TIMESTAMP '2025-01-01'
), per_user AS (
  SELECT user_id, count(*) AS orders, sum(total_amount) AS s, count(total_amount) AS n,
         max(coalesce(order_date, CAST(created_at AS DATE))) AS last_day
  FROM counted GROUP BY user_id
), metrics AS (
  SELECT u.id,
         coalesce(p.orders, 0) AS orders,
         coalesce(p.s, 0)::DECIMAL(38,2) AS spend,
         coalesce(p.s::DECIMAL(38,12) / p.n, 0) AS mean_order,
         p.last_day
  FROM shop_users u LEFT JOIN per_user p ON p.user_id = u.id
  WHERE p.user_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.id)
), classed AS (
  SELECT CASE WHEN orders >= 10 AND spend >= 50000 THEN 'VIP'
              WHEN orders >= 5 AND spend >= 20000 THEN 'PREMIUM'
              WHEN orders >= 2 AND spend >= 5000 THEN 'REGULAR'
              WHEN orders >= 1 THEN 'NEW' ELSE 'INACTIVE' END AS segment,
         CASE WHEN DATE '2025-01-01' - last_day <= 30 THEN 'ACTIVE'
              WHEN DATE '2025-01-01' - last_day <= 90 THEN 'AT_RISK' ELSE 'CHURNED' END AS activity,
         spend, mean_order
  FROM metrics
), g AS (
  SELECT segment, activity, count(*) AS customers_count, sum(spend) AS revenue, sum(mean_order) AS mo
  FROM classed GROUP BY segment, activity
)
SELECT segment, activity, customers_count,
       round((revenue / customers_count)::DECIMAL(38,8), 2)::DECIMAL(38,2) AS avg_total_spent,
       round((mo / customers_count)::DECIMAL(38,8), 2)::DECIMAL(38,2) AS avg_order_value,
       revenue::DECIMAL(38,2) AS segment_revenue,
       round((revenue * 100 / sum(revenue) OVER ())::DECIMAL(38,8), 2)::DECIMAL(38,2) AS revenue_share_percent
FROM g
"""
