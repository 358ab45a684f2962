"""Daily and monthly sales series: moving statistics, funnel and forecasts.

A series has one row per day or month, a bounded number, so the sliding
windows here run over the aggregated series, never over raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import day_start, next_day_start, ntz, shift_months, to_datetime
from shoplens.functions.numeric import WIDE_MONEY
from shoplens.operators.base import with_scalars


def sales_time_series(orders: DataFrame, start="2024-01-01", end="2024-12-31", status: str = "COMPLETED") -> DataFrame:
    """Daily revenue with 7- and 30-row moving means, change, deviation and z-score.

    Absolute z above 2 is flagged SPIKE or DROP. A z-score that cannot be
    computed (one row, zero deviation) is 0.
    """
    daily = (
        orders.filter(
            (F.col("status") == status)
            & (F.col("created_at") >= day_start(start))
            & (F.col("created_at") < next_day_start(end))
        )
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.sum("total_amount").alias("rev"), F.count(F.lit(1)).alias("orders"))
    )
    w = Window.orderBy("day")
    rd = F.col("rev").cast("double")
    ma7 = F.avg(rd).over(w.rowsBetween(-6, 0))
    ma30 = F.avg(rd).over(w.rowsBetween(-29, 0))
    sd30 = F.stddev_samp(rd).over(w.rowsBetween(-29, 0))
    prev = F.lag("rev").over(w)
    base = daily.select(
        "day",
        F.col("rev").cast(WIDE_MONEY).alias("revenue"),
        "orders",
        ma7.alias("ma7"),
        ma30.alias("moving_average_30"),
        prev.cast(WIDE_MONEY).alias("previous_revenue"),
        sd30.alias("sd30"),
    )
    r = F.col("revenue").cast("double")
    m30, sd = F.col("moving_average_30"), F.col("sd30")
    prev_d = F.col("previous_revenue").cast("double")
    z = F.coalesce(F.when(sd != 0, (r - m30) / sd), F.lit(0.0))
    return base.select(
        "day",
        "revenue",
        "orders",
        "ma7",
        "moving_average_30",
        "previous_revenue",
        F.when(prev_d != 0, (r - prev_d) / prev_d * 100).alias("change_percent"),
        "sd30",
        F.when(m30 != 0, (r - m30) / m30 * 100).alias("deviation_percent"),
        z.alias("z_score"),
        F.when(z > 2, "SPIKE").when(z < -2, "DROP").otherwise("NORMAL").alias("flag"),
    )


def _monthly_history(orders: DataFrame, as_of, history: int, status: str) -> DataFrame:
    end = to_datetime(as_of)
    first = shift_months(end.replace(day=1, hour=0, minute=0, second=0, microsecond=0), -history)
    return (
        orders.filter(
            (F.col("status") == status) & (F.col("created_at") >= ntz(first)) & (F.col("created_at") < ntz(end))
        )
        .groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
        .agg(
            F.sum("total_amount").cast("double").alias("revenue"),
            F.count(F.lit(1)).cast("double").alias("orders"),
            F.avg("total_amount").cast("double").alias("avg_order"),
        )
    )


def sales_forecast(orders: DataFrame, as_of="2025-01-01", history: int = 12, horizon: int = 6,
                   status: str = "COMPLETED") -> DataFrame:
    """Monthly history with trend and seasonality, plus ``horizon + 1`` seasonal-mean forecast months.

    HISTORICAL rows: revenue, orders, mean order, trend (mean of this and 2
    previous rows), seasonal (revenue over the revenue 12 rows back, else 1),
    distance from the mean in percent, and the sample deviation of all
    history revenues. FORECAST rows, for ``as_of`` plus 0..horizon months:
    the mean revenue times the mean seasonal factor of history rows of the
    same calendar month, else the overall mean; bounds 0.8 and 1.2 times the
    mean; other figures are history means. Method SEASONAL_MEAN; no fit, so
    R squared is NULL.
    """
    hist = _monthly_history(orders, as_of, history, status)
    w = Window.orderBy("month")
    lag12 = F.lag("revenue", 12).over(w)
    rows = hist.select(
        "month",
        "revenue",
        "orders",
        "avg_order",
        F.avg("revenue").over(w.rowsBetween(-2, 0)).alias("trend"),
        F.when(lag12 > 0, F.col("revenue") / lag12).otherwise(F.lit(1.0)).alias("seasonal"),
    )
    stats = hist.agg(
        F.avg("revenue").alias("_mean"),
        F.stddev_samp("revenue").alias("_sd"),
        F.avg("orders").alias("_orders"),
        F.avg("avg_order").alias("_aov"),
    )
    historical = rows.transform(with_scalars, stats).select(
        F.lit("HISTORICAL").alias("row_type"),
        "month",
        "revenue",
        "orders",
        "avg_order",
        "trend",
        "seasonal",
        F.when(F.col("_mean") != 0, (F.col("revenue") - F.col("_mean")) / F.col("_mean") * 100).alias("distance_percent"),
        F.col("_sd").alias("std_dev"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        F.lit("SEASONAL_MEAN").alias("method"),
        F.lit(None).cast("double").alias("r_squared"),
    )
    by_month = historical.groupBy(F.month("month").alias("_moy")).agg(
        F.avg("revenue").alias("_mrev"), F.avg("seasonal").alias("_mseas")
    )
    hist_means = historical.agg(
        F.avg("trend").alias("_trend"), F.avg("distance_percent").alias("_dist")
    )
    start = to_datetime(as_of).date()
    spark = orders.sparkSession
    future = spark.range(0, horizon + 1).select(F.add_months(F.lit(start), F.col("id").cast("int")).alias("month"))
    forecast = (
        future.withColumn("_moy", F.month("month"))
        .join(F.broadcast(by_month), "_moy", "left")
        .transform(with_scalars, stats)
        .transform(with_scalars, hist_means)
        .select(
            F.lit("FORECAST").alias("row_type"),
            "month",
            F.coalesce(F.col("_mrev") * F.col("_mseas"), F.col("_mean")).alias("revenue"),
            F.col("_orders").alias("orders"),
            F.col("_aov").alias("avg_order"),
            F.col("_trend").alias("trend"),
            F.coalesce(F.col("_mseas"), F.lit(1.0)).alias("seasonal"),
            F.col("_dist").alias("distance_percent"),
            F.col("_sd").alias("std_dev"),
            (F.col("_mean") * 0.8).alias("lower"),
            (F.col("_mean") * 1.2).alias("upper"),
            F.lit("SEASONAL_MEAN").alias("method"),
            F.lit(None).cast("double").alias("r_squared"),
        )
    )
    return historical.unionByName(forecast)


def sales_forecast_linear(orders: DataFrame, as_of="2025-01-01", history: int = 12, horizon: int = 6,
                          status: str = "COMPLETED") -> DataFrame:
    """Least-squares line through the monthly revenue, projected ``horizon + 1`` months.

    ``x`` is the month's position 1..history in the history window by
    calendar order; the forecast for ``as_of`` plus k months uses
    ``x = history + 1 + k``.
    """
    end = to_datetime(as_of)
    first = shift_months(end.replace(day=1, hour=0, minute=0, second=0, microsecond=0), -history).date()
    hist = _monthly_history(orders, as_of, history, status).withColumn(
        "x", (F.months_between(F.col("month"), F.lit(first)) + 1).cast("double")
    )
    fit = hist.agg(
        F.regr_slope("revenue", "x").alias("slope"),
        F.regr_intercept("revenue", "x").alias("intercept"),
        F.regr_r2("revenue", "x").alias("r_squared"),
    )
    spark = orders.sparkSession
    future = spark.range(0, horizon + 1).select(
        F.add_months(F.lit(end.date()), F.col("id").cast("int")).alias("month"),
        (F.col("id") + history + 1).cast("double").alias("x"),
    )
    return future.transform(with_scalars, fit).select(
        "month",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("forecast"),
        "slope",
        "intercept",
        "r_squared",
        F.lit("LINEAR").alias("method"),
    )


FUNNEL_STAGES = ("VISIT", "BROWSE", "CART", "CHECKOUT", "PURCHASE")


def sales_funnel(users: DataFrame, orders: DataFrame, start="2024-01-01", end="2024-12-31",
                 cart=("PENDING", "CONFIRMED", "COMPLETED"), checkout=("CONFIRMED", "COMPLETED"),
                 purchase=("COMPLETED",)) -> DataFrame:
    """Distinct users at five stages, with conversion, dropouts, revenue and trend per stage.

    VISIT: users registered in the range. BROWSE: users with any order in
    the range. CART, CHECKOUT, PURCHASE: users with an order of the given
    statuses in the range. Stages are not nested (a buyer need not have
    registered in the range), so conversion can pass 100% and dropouts can be
    negative. Revenue and revenue per user are given for the last two
    stages; deals for the last. Trend compares a stage's conversion with the
    previous stage's: IMPROVING, DECLINING or STABLE.
    """
    lo, hi = day_start(start), next_day_start(end)
    in_range = orders.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    per_user = in_range.groupBy("user_id").agg(
        F.lit(True).alias("browse"),
        F.max(F.col("status").isin(list(cart))).alias("cart"),
        F.max(F.col("status").isin(list(checkout))).alias("checkout"),
        F.max(F.col("status").isin(list(purchase))).alias("purchase"),
        F.sum(F.when(F.col("status").isin(list(checkout)), F.col("total_amount"))).alias("checkout_rev"),
        F.sum(F.when(F.col("status").isin(list(purchase)), F.col("total_amount"))).alias("purchase_rev"),
        F.count(F.when(F.col("status").isin(list(purchase)), 1)).alias("deals"),
    )
    visits = users.filter((F.col("registration_date") >= lo) & (F.col("registration_date") < hi)).agg(
        F.count(F.lit(1)).alias("VISIT")
    )
    counts = per_user.agg(
        F.count(F.lit(1)).alias("BROWSE"),
        F.count(F.when(F.col("cart"), 1)).alias("CART"),
        F.count(F.when(F.col("checkout"), 1)).alias("CHECKOUT"),
        F.count(F.when(F.col("purchase"), 1)).alias("PURCHASE"),
        F.coalesce(F.sum("checkout_rev"), F.lit(0)).alias("rev_CHECKOUT"),
        F.coalesce(F.sum("purchase_rev"), F.lit(0)).alias("rev_PURCHASE"),
        F.sum("deals").alias("deals"),
    ).transform(with_scalars, visits)
    stack = ", ".join(f"{i}, '{s}', {s}" for i, s in enumerate(FUNNEL_STAGES, start=1))
    stages = counts.selectExpr(
        f"stack({len(FUNNEL_STAGES)}, {stack}) AS (stage_order, stage, users)", "rev_CHECKOUT", "rev_PURCHASE", "deals"
    )
    # Five rows: plain windows.
    w = Window.orderBy("stage_order")
    users_c = F.col("users").cast("double")
    prev, nxt, first_u = F.lag("users").over(w), F.lead("users").over(w), F.first("users").over(w)
    conv_prev = F.when(prev > 0, F.round(users_c * 100 / prev, 2))
    out = stages.select(
        "stage_order",
        "stage",
        "users",
        nxt.alias("next_stage_users"),
        conv_prev.alias("conversion_from_previous"),
        F.when(first_u > 0, F.round(users_c * 100 / first_u, 2)).alias("conversion_from_first"),
        (F.col("users") - nxt).alias("dropouts"),
        F.when(F.col("users") > 0, F.round((F.col("users") - nxt) * 100.0 / F.col("users"), 2)).alias("dropout_rate"),
        F.when(F.col("stage") == "CHECKOUT", F.col("rev_CHECKOUT"))
        .when(F.col("stage") == "PURCHASE", F.col("rev_PURCHASE"))
        .cast(WIDE_MONEY)
        .alias("revenue"),
        F.when(F.col("stage") == "PURCHASE", F.col("deals")).alias("deals"),
    )
    out = out.withColumn(
        "revenue_per_user",
        F.when(F.col("users") > 0, F.round(F.col("revenue") / F.col("users"), 2)).cast(WIDE_MONEY),
    ).withColumn(
        "deal_rate",
        F.when((F.col("stage") == "PURCHASE") & (F.col("users") > 0), F.round(F.col("deals") * 100.0 / F.col("users"), 2)),
    )
    prev_conv = F.lag("conversion_from_previous").over(w)
    return out.withColumn(
        "trend",
        F.when(prev_conv.isNull() | F.col("conversion_from_previous").isNull(), "STABLE")
        .when(F.col("conversion_from_previous") > prev_conv, "IMPROVING")
        .when(F.col("conversion_from_previous") < prev_conv, "DECLINING")
        .otherwise("STABLE"),
    )


SALES_TIME_SERIES_SQL = """
WITH d AS (SELECT CAST(created_at AS DATE) AS day, sum(total_amount) AS rev, count(*) AS orders
           FROM shop_orders WHERE status = 'COMPLETED'
             AND created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01' GROUP BY 1),
b AS (SELECT day, rev::DECIMAL(38,2) AS revenue, orders,
             avg(rev::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
             avg(rev::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_average_30,
             (lag(rev) OVER (ORDER BY day))::DECIMAL(38,2) AS previous_revenue,
             stddev_samp(rev::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd30 FROM d),
z AS (SELECT *, coalesce(CASE WHEN sd30 <> 0 THEN (revenue::DOUBLE - moving_average_30) / sd30 END, 0) AS z_score FROM b)
SELECT day, revenue, orders, ma7, moving_average_30, previous_revenue,
       CASE WHEN previous_revenue <> 0 THEN (revenue::DOUBLE - previous_revenue::DOUBLE) / previous_revenue::DOUBLE * 100 END AS change_percent,
       sd30,
       CASE WHEN moving_average_30 <> 0 THEN (revenue::DOUBLE - moving_average_30) / moving_average_30 * 100 END AS deviation_percent,
       z_score, CASE WHEN z_score > 2 THEN 'SPIKE' WHEN z_score < -2 THEN 'DROP' ELSE 'NORMAL' END AS flag
FROM z
"""

SALES_FORECAST_LINEAR_SQL = """
WITH h AS (SELECT date_trunc('month', created_at)::DATE AS month, sum(total_amount)::DOUBLE AS y
           FROM shop_orders WHERE status = 'COMPLETED'
             AND created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01' GROUP BY 1),
x AS (SELECT month(month)::DOUBLE AS x, y FROM h),
f AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared FROM x),
m AS (SELECT (DATE '2025-01-01' + to_months(k))::DATE AS month, (13 + k)::DOUBLE AS xx FROM range(0, 7) t(k))
SELECT m.month, f.intercept + f.slope * m.xx AS forecast, f.slope, f.intercept, f.r_squared, 'LINEAR' AS method
FROM m, f
"""


SALES_FORECAST_SQL = """
WITH h0 AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(sum(total_amount) AS DOUBLE) AS revenue,
         CAST(count(*) AS DOUBLE) AS orders, CAST(avg(total_amount) AS DOUBLE) AS avg_order
  FROM shop_orders
  WHERE status = 'COMPLETED' AND created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
  GROUP BY 1),
h AS (
  SELECT *, avg(revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trend,
         coalesce(revenue / lag(revenue, 12) OVER (ORDER BY month), 1.0) AS seasonal,
         (revenue - avg(revenue) OVER ()) / avg(revenue) OVER () * 100 AS distance_percent,
         stddev_samp(revenue) OVER () AS std_dev
  FROM h0),
m AS (SELECT avg(revenue) AS mean_rev, avg(orders) AS mean_orders, avg(avg_order) AS mean_avg,
             avg(trend) AS mean_trend, avg(seasonal) AS mean_seasonal, avg(distance_percent) AS mean_dist,
             max(std_dev) AS sd FROM h),
moy AS (SELECT month(month) AS moy, avg(revenue) * avg(seasonal) AS rev FROM h GROUP BY 1),
f AS (SELECT CAST(d AS DATE) AS month FROM generate_series(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(d))
SELECT 'HISTORICAL' AS row_type, month, revenue, orders, avg_order, trend, seasonal, distance_percent, std_dev,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper, 'SEASONAL_MEAN' AS method,
       CAST(NULL AS DOUBLE) AS r_squared
FROM h
UNION ALL
SELECT 'FORECAST', f.month, coalesce(moy.rev, m.mean_rev), m.mean_orders, m.mean_avg, m.mean_trend, m.mean_seasonal,
       m.mean_dist, m.sd, 0.8 * m.mean_rev, 1.2 * m.mean_rev, 'SEASONAL_MEAN', CAST(NULL AS DOUBLE)
FROM f CROSS JOIN m LEFT JOIN moy ON moy.moy = month(f.month)
"""
