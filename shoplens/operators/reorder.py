"""How many units to reorder, from a forecast of next month's demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import shift_months
from shoplens.operators.base import SHIPPED_OR_BETTER, distinct_lines, durable, with_scalars


def monthly_units(order_items: DataFrame, orders: DataFrame, statuses=SHIPPED_OR_BETTER) -> DataFrame:
    """``product_id, month, units``: units sold per product and month of the order's creation."""
    sold = orders.filter(F.col("status").isin(list(statuses))).select(
        F.col("id").alias("order_id"), F.trunc(F.to_date("created_at"), "month").alias("month"))
    lines = distinct_lines(order_items.filter("quantity > 0"))
    return lines.join(sold, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))


def expected_units(products: DataFrame, units: DataFrame, start: dt.datetime, month: dt.datetime) -> DataFrame:
    """``product_id, forecast``: units expected in ``month`` from those of the months from ``start`` until then.

    A product's mean month says little if its sales jump about and all
    products sell alike, and much if they differ more than chance explains. The
    forecast therefore mixes it with the mean over all products, by the share
    of the spread between products' means that is not chance (Buehlmann's
    credibility). Months without sales count as zero.
    """
    n = (month.year - start.year) * 12 + month.month - start.month
    if n < 2:
        raise ValueError("a forecast needs two months of history or more")
    past = units.filter((F.col("month") >= F.lit(start.date())) & (F.col("month") < F.lit(month.date())))
    sums = past.groupBy("product_id").agg(F.sum("units").alias("_s"), F.sum(F.col("units") * F.col("units")).alias("_q"))
    own = products.select(F.col("id").alias("product_id")).join(sums, "product_id", "left")
    mean = F.coalesce("_s", F.lit(0)) / F.lit(float(n))
    own = own.withColumn("_mean", mean).withColumn("_var", (F.coalesce("_q", F.lit(0)) - n * F.col("_mean") ** 2) / (n - 1))
    spread = own.agg(F.avg("_mean").alias("_all"), F.coalesce(F.var_samp("_mean"), F.lit(0.0)).alias("_spread"), (F.avg("_var") / n).alias("_chance"))
    trust = F.coalesce(F.try_divide(F.greatest(F.col("_spread") - F.col("_chance"), F.lit(0.0)), F.col("_spread")), F.lit(1.0))
    forecast = trust * F.col("_mean") + (1 - trust) * F.col("_all")
    return with_scalars(own, spread).select("product_id", F.greatest(forecast, F.lit(0.0)).alias("forecast"))


def reorder_plan(products: DataFrame, order_items: DataFrame, orders: DataFrame, start="2023-01-01", month="2025-01-01") -> DataFrame:
    """Units expected in ``month`` per product, the stock, and what to reorder to meet them.

    ``test_forecast`` is made the same way for the month before, from what was
    known then, to be held against the ``test_units`` sold in it. NULL stock
    counts as 0; negative stock is owed and reordered too.
    """
    start, month = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(month)
    before = shift_months(month, -1)
    units = durable(monthly_units(order_items, orders))
    forecast, test = expected_units(products, units, start, month), expected_units(products, units, start, before)
    tested = units.filter(F.col("month") == F.lit(before.date())).select("product_id", F.col("units").alias("test_units"))
    stock = products.select(F.col("id").alias("product_id"), F.coalesce("stock_quantity", F.lit(0)).alias("stock"))
    plan = stock.join(test.withColumnRenamed("forecast", "test_forecast"), "product_id").join(forecast, "product_id").join(tested, "product_id", "left")
    return plan.select(
        "product_id", "test_forecast", F.coalesce("test_units", F.lit(0)).alias("test_units"), "forecast", "stock",
        F.greatest(F.ceil(F.col("forecast") - F.col("stock")), F.lit(0)).cast("bigint").alias("reorder_quantity"),
    )
