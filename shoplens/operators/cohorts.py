"""Monthly customer cohorts: retention and lifetime value.

Orders are first reduced to one row per (user, month); the cohort of a user
is the earliest of its months, taken with a window over that user's month
rows (a bounded number per user), so no per-order window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import ntz, shift_months, to_datetime
from shoplens.functions.numeric import WIDE_MONEY, mean_half_up, ratio_half_up
from shoplens.operators.base import SETTLED


def _months_between(later, earlier):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def user_months(orders: DataFrame, statuses=SETTLED, month_of=None) -> DataFrame:
    """One row per (user, sale month) with order count, amount sum and count, and the user's cohort."""
    month_of = month_of if month_of is not None else F.coalesce(F.col("order_date"), F.to_date("created_at"))
    per_month = (
        orders.filter(F.col("status").isin(list(statuses)))
        .groupBy("user_id", F.trunc(month_of, "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("s"),
            F.count("total_amount").alias("n"),
        )
    )
    return per_month.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))


def cohort_retention(orders: DataFrame, statuses=SETTLED, compat: bool = False) -> DataFrame:
    """Per cohort and elapsed month: size, active users, retention, mean order and revenue.

    ``month_number`` counts whole calendar months from the cohort month (13
    months later is 13). The mean order is the mean over active users of
    their own mean non-NULL amount that month.

    ``compat=True`` gives the legacy results of this report: the
    month number is the month field of the elapsed interval, which wraps at
    12 (month 13 reads as 1, and such months share a row), and the cohort
    size is counted per activity month, so it equals the active customers
    and retention is always 100.
    """
    elapsed = _months_between(F.col("month"), F.col("cohort_month"))
    um = user_months(orders, statuses).withColumn("month_number", elapsed % 12 if compat else elapsed)
    if compat:
        # One row per (user, cohort, month number): the legacy grouping counts each user once there.
        um = um.groupBy("user_id", "cohort_month", "month_number").agg(
            F.sum("orders").alias("orders"), F.sum("s").alias("s"), F.sum("n").alias("n"))
        sizes = um.groupBy("cohort_month", "month_number").agg(F.count(F.lit(1)).alias("cohort_size"))
        keys = ["cohort_month", "month_number"]
    else:
        sizes = um.filter(F.col("month_number") == 0).groupBy("cohort_month").agg(
            F.count(F.lit(1)).alias("cohort_size"))
        keys = ["cohort_month"]
    user_mean = F.when(F.col("n") > 0, (F.col("s") / F.col("n")).cast("decimal(38,12)"))
    activity = um.groupBy("cohort_month", "month_number").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum(user_mean).alias("_mean_sum"),
        F.count(user_mean).alias("_mean_n"),
        F.sum("s").alias("_rev"),
    )
    return activity.join(sizes, keys).select(
        "cohort_month",
        "month_number",
        "cohort_size",
        "active_customers",
        ratio_half_up(F.col("active_customers"), F.col("cohort_size"), 2, factor=100).alias("retention_percent"),
        mean_half_up(F.col("_mean_sum"), F.col("_mean_n")).alias("avg_order_value"),
        F.col("_rev").cast(WIDE_MONEY).alias("revenue"),
    )


def cohort_ltv(orders: DataFrame, as_of="2025-01-01", start_month=None, max_periods: int = 12,
               statuses=("COMPLETED",), compat: bool = False) -> DataFrame:
    """Per cohort and period since first order: retention, revenue and lifetime-value figures.

    Cohorts start at ``start_month`` (default: 12 months before ``as_of``);
    periods run 0..``max_periods``. With retention r (percent) and cumulative
    revenue R: realized LTV = R, predicted = R x 100 / r, projected = 1.2 R,
    conversion = r / 100, churn = 100 - r (0 in period 0), expected
    lifetime = 100 / r months. LTV is per cohort, not per customer. Months
    come from the order's creation time; orders at or after ``as_of`` are
    ignored.

    ``compat=True`` gives the legacy results of this report: months come from
    the order date, orders without one being left out, and the period is the
    month field of the elapsed interval, which wraps at 12. A cohort then has
    one row per month with sales, several of which may carry the same period,
    and its revenue is added up in order of period and month.
    """
    end = to_datetime(as_of)
    first = to_datetime(start_month) if start_month is not None else shift_months(end.replace(day=1), -12)
    recent = orders.filter(F.col("created_at") < ntz(end))
    recent = recent.filter("order_date is not null") if compat else recent
    elapsed = _months_between(F.col("month"), F.col("cohort_month"))
    um = user_months(recent, statuses, F.col("order_date") if compat else F.to_date("created_at"))
    um = um.withColumns({"_elapsed": elapsed, "period": elapsed % 12 if compat else elapsed})
    um = um.filter((F.col("cohort_month") >= F.lit(first.date())) & (F.col("period") <= max_periods))
    sizes = um.filter(F.col("_elapsed") == 0).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = um.groupBy("cohort_month", "period", "_elapsed").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("s"), F.lit(0)).alias("_rev"),
    )
    # A cohort has a row per month at most.
    w = Window.partitionBy("cohort_month").orderBy("period", "_elapsed").rowsBetween(Window.unboundedPreceding, 0)
    j = per.join(sizes, "cohort_month").withColumn("_cum", F.sum("_rev").over(w))
    r = F.col("active_customers") * 100.0 / F.col("cohort_size")
    return j.select(
        "cohort_month",
        "period",
        "cohort_size",
        "active_customers",
        ratio_half_up(F.col("active_customers"), F.col("cohort_size"), 2, factor=100).alias("retention_percent"),
        F.col("_rev").cast(WIDE_MONEY).alias("period_revenue"),
        F.col("_cum").cast(WIDE_MONEY).alias("cumulative_revenue"),
        mean_half_up(F.col("_rev"), F.col("orders")).alias("revenue_per_order"),
        ratio_half_up(F.col("orders"), F.col("active_customers"), 2).alias("orders_per_customer"),
        F.col("_cum").cast(WIDE_MONEY).alias("realized_ltv"),
        F.round(F.col("_cum").cast("double") * 100.0 / r, 2).alias("predicted_ltv"),
        F.round(F.col("_cum").cast("double") * 1.2, 2).alias("projected_ltv"),
        F.round(r / 100.0, 4).alias("conversion_rate"),
        F.when(F.col("period") == 0, F.lit(0.0)).otherwise(F.round(100.0 - r, 2)).alias("churn_rate"),
        F.round(100.0 / r, 2).alias("expected_lifetime_months"),
    )


COHORT_RETENTION_SQL = """
WITH um AS (
  SELECT user_id, date_trunc('month', coalesce(order_date, CAST(created_at AS DATE)))::DATE AS month,
         sum(total_amount) AS s, count(total_amount) AS n
  FROM shop_orders WHERE status IN ('COMPLETED','DELIVERED') GROUP BY 1, 2),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM um),
m AS (SELECT *, CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS month_number FROM c),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM m WHERE month_number = 0 GROUP BY 1)
SELECT m.cohort_month, m.month_number, sz.cohort_size, count(*) AS active_customers,
       round((count(*) * 100.0 / sz.cohort_size)::DECIMAL(38,8), 2)::DECIMAL(38,2) AS retention_percent,
       round((avg(CASE WHEN n > 0 THEN s::DECIMAL(38,12) / n END))::DECIMAL(38,8), 2)::DECIMAL(38,2) AS avg_order_value,
       sum(s)::DECIMAL(38,2) AS revenue
FROM m JOIN sz USING (cohort_month) GROUP BY m.cohort_month, m.month_number, sz.cohort_size
"""
