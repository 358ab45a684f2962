"""Sales-force rankings over employees and their booked sales.

Sales are aggregated per seller before any window runs, so the windows see
one row per seller. Sellers are employees, a bounded table; ranks within a
region use plain partitioned windows, and the quartile split over all
sellers uses the global-order helper so it never depends on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_of_ts
from shoplens.functions.numeric import WIDE_MONEY, mean_half_up, ratio_half_up
from shoplens.operators.base import with_scalars
from shoplens.operators.ordering import ntile_of, rank_by_value, running_order


def _completed_sales(employees: DataFrame, sales: DataFrame, status: str = "COMPLETED") -> DataFrame:
    per_seller = (
        sales.filter(F.col("status") == status)
        .groupBy(F.col("salesperson_id").alias("seller_id"))
        .agg(F.sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("transaction_count"))
    )
    return per_seller.join(employees.select(F.col("id").alias("seller_id"), "name", "region"), "seller_id")


def _region_ranks(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("region").orderBy(F.col("total_sales").desc())
    w_rn = Window.partitionBy("region").orderBy(F.col("total_sales").desc(), F.col("seller_id").asc())
    return (
        df.withColumn("region_rank", F.rank().over(w))
        .withColumn("dense_rank", F.dense_rank().over(w))
        .withColumn("row_number", F.row_number().over(w_rn))
    )


def seller_ranking(employees: DataFrame, sales: DataFrame) -> DataFrame:
    """Sellers with positive completed sales, ranked within region, with market share.

    Market share is ``round(sales / total, 4) x 100`` where the total is over
    the ranked sellers; it comes from a one-row broadcast aggregate.
    """
    positive = _completed_sales(employees, sales).filter(F.col("total_sales") > 0)
    total = positive.agg(F.sum("total_sales").alias("all_sales"))
    ranked = _region_ranks(positive).transform(with_scalars, total)
    return ranked.select(
        "seller_id",
        "name",
        "region",
        F.col("total_sales").cast(WIDE_MONEY).alias("total_sales"),
        "transaction_count",
        "region_rank",
        "dense_rank",
        "row_number",
        (ratio_half_up(F.col("total_sales"), F.col("all_sales"), 4) * 100).cast(WIDE_MONEY).alias("market_share_percent"),
    )


def top_sellers(employees: DataFrame, sales: DataFrame, limit: int | None = 10) -> DataFrame:
    """The best ``limit`` rows of :func:`seller_ranking`, shares taken before the cut."""
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative: {limit}")
    ranked = seller_ranking(employees, sales).orderBy(F.col("total_sales").desc(), F.col("seller_id").asc())
    return ranked if limit is None else ranked.limit(limit)


def ranking_violations(ranking: DataFrame) -> DataFrame:
    """Every ranking row breaking ``dense_rank <= rank <= row_number`` or with negative sales."""
    bad_order = ~((F.col("dense_rank") <= F.col("region_rank")) & (F.col("region_rank") <= F.col("row_number")))
    reasons = F.array_compact(
        F.array(
            F.when(F.coalesce(bad_order, F.lit(True)), F.lit("RANK_ORDER")),
            F.when(F.col("total_sales") < 0, F.lit("NEGATIVE_SALES")),
        )
    )
    return ranking.select("seller_id", F.explode(reasons).alias("reason"))


def seller_vs_region(employees: DataFrame, sales: DataFrame, status: str = "COMPLETED") -> DataFrame:
    """Each seller's sales as a percent of the regional mean.

    Employees are joined to their transactions; a pair counts when its status
    is ``status`` or NULL, and an employee with no transactions counts with
    sales 0. Employees whose transactions all have other statuses are left
    out. The regional mean includes the idle employees, who are dropped
    afterwards; ranks are taken over the remaining sellers.
    """
    per_emp = sales.groupBy(F.col("salesperson_id").alias("seller_id")).agg(
        F.count(F.lit(1)).alias("any_tx"),
        F.count(F.when((F.col("status") == status) | F.col("status").isNull(), 1)).alias("counted"),
        F.sum(F.when((F.col("status") == status) | F.col("status").isNull(), F.col("amount"))).alias("s"),
    )
    kept = (
        employees.select(F.col("id").alias("seller_id"), "region")
        .join(per_emp, "seller_id", "left")
        .filter(F.col("any_tx").isNull() | (F.col("counted") > 0))
        .withColumn("total_sales", F.coalesce(F.col("s"), F.lit(0)).cast(WIDE_MONEY))
    )
    region = Window.partitionBy("region")
    with_mean = kept.withColumn("_rsum", F.sum("total_sales").over(region)).withColumn(
        "_rcnt", F.count(F.lit(1)).over(region)
    )
    active = _region_ranks(with_mean.filter(F.col("any_tx").isNotNull()))
    # sales / (rsum / rcnt) x 100 = sales x rcnt x 100 / rsum
    return active.select(
        "seller_id",
        "region",
        "total_sales",
        ratio_half_up(F.col("total_sales") * F.col("_rcnt"), F.col("_rsum"), 2, factor=100).alias(
            "percent_of_region_avg"
        ),
        "region_rank",
        "dense_rank",
        "row_number",
    )


def seller_quartile(employees: DataFrame, sales: DataFrame, quartile: int = 1) -> DataFrame:
    """Members of one of four buckets of sellers with positive sales, ranked within it."""
    if quartile not in (1, 2, 3, 4):
        raise ValueError(f"quartile must be 1-4: {quartile}")
    positive = _completed_sales(employees, sales).filter(F.col("total_sales") > 0)
    total = positive.agg(F.count(F.lit(1)).alias("_n"))
    ordered = running_order(positive, [F.col("total_sales").desc(), F.col("seller_id").asc()])
    bucketed = ordered.transform(with_scalars, total).withColumn("quartile", ntile_of(F.col("position"), F.col("_n"), 4))
    members = bucketed.filter(F.col("quartile") == quartile)
    ranked = rank_by_value(members, "total_sales", descending=True, rank="quartile_rank")
    return ranked.select(
        "seller_id",
        "region",
        F.col("total_sales").cast(WIDE_MONEY).alias("total_sales"),
        "quartile",
        "quartile_rank",
    )


def daily_running_totals(sales: DataFrame, as_of="2025-01-01", days: int = 30, status: str = "COMPLETED") -> DataFrame:
    """Completed sales per day over the trailing ``days``, with running total and growth.

    Growth is ``round((today - previous) / previous, 4) x 100`` against the
    previous row with sales, 0 for the first row or a non-positive previous.
    The window runs over at most ``days`` rows.
    """
    end = as_of_ts(as_of).cast("date")
    start = F.date_sub(end, days)
    daily = (
        sales.filter((F.col("status") == status) & (F.col("sale_date") >= start) & (F.col("sale_date") < end))
        .groupBy("sale_date")
        .agg(F.sum("amount").alias("daily"), F.count(F.lit(1)).alias("transaction_count"), F.count("amount").alias("n"))
    )
    w = Window.orderBy("sale_date")
    prev = F.lag("daily").over(w)
    return daily.select(
        "sale_date",
        F.col("daily").cast(WIDE_MONEY).alias("daily_sales"),
        F.sum("daily").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(WIDE_MONEY).alias("cumulative_sales"),
        "transaction_count",
        mean_half_up(F.col("daily"), F.col("n")).alias("avg_sale"),
        F.when(prev > 0, (ratio_half_up(F.col("daily") - prev, prev, 4) * 100))
        .otherwise(F.lit(0))
        .cast(WIDE_MONEY)
        .alias("growth_percent"),
    )


def _r4x100(expr: str) -> str:
    return f"(round(({expr})::DECIMAL(38,10), 4) * 100)::DECIMAL(38,2)"


def refund_rate_by_region(orders: DataFrame, sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Cancelled orders and refunded seller sales per region and month, with their shares in percent.

    Orders count in the month of ``created_at``, sales in that of
    ``sale_date`` and in their seller's region (NULL if unknown). A share is
    NULL where nothing was counted.
    """
    month = lambda c: F.trunc(F.to_date(c), "month").alias("month")
    own = employees.select(F.col("id").alias("salesperson_id"), "region")
    none = F.lit(0).cast("bigint")
    by_order = orders.groupBy("region", month("created_at")).agg(
        F.count(F.lit(1)).alias("o"), F.count(F.when(F.col("status") == "CANCELLED", 1)).alias("oc")
    )
    # Summed per seller first, so few rows meet the employees.
    by_seller = sales.groupBy("salesperson_id", month("sale_date")).agg(
        F.count(F.lit(1)).alias("s"), F.count(F.when(F.col("status") == "REFUNDED", 1)).alias("sr")
    )
    by_sale = by_seller.join(own, "salesperson_id", "left").select("region", "month", none.alias("o"), none.alias("oc"), "s", "sr")
    both = by_order.select("region", "month", "o", "oc", none.alias("s"), none.alias("sr")).unionByName(by_sale)
    total = both.groupBy("region", "month").agg(*[F.sum(c).alias(c) for c in ("o", "oc", "s", "sr")])
    share = lambda part, whole: ratio_half_up(F.col(part), F.col(whole), 2, factor=100).cast("decimal(5,2)")
    return total.select(
        "region", "month", F.col("o").alias("orders_count"), F.col("oc").alias("cancelled_orders"),
        share("oc", "o").alias("cancelled_percent"), F.col("s").alias("sales_count"),
        F.col("sr").alias("refunded_sales"), share("sr", "s").alias("refunded_percent"),
    )


# Commission in percent by the month it came into force; each rate belongs to the tier that begins at the same place.
COMMISSION_TIERS = (0, 1_000, 10_000, 100_000, 1_000_000)
COMMISSION_RATES = {
    "2023-01-01": ("1", "2", "3", "4.5", "6"),
    "2023-10-01": ("1.5", "2.2", "3.5", "4.5", "5.5"),
    "2024-07-01": ("1.2", "2.5", "3.5", "5", "6"),
}


def seller_commission(sales: DataFrame, employees: DataFrame, rates=COMMISSION_RATES, tiers=COMMISSION_TIERS) -> DataFrame:
    """Commission per seller and month on completed sales.

    The highest tier that the month's sales reach gives the rate for the whole
    sum. Negative sales, and months before the first rates, earn nothing.
    """
    month = F.trunc("sale_date", "month")
    sold = sales.filter("status = 'COMPLETED'").groupBy(F.col("salesperson_id").alias("seller_id"), month.alias("month")).agg(
        F.sum("amount").cast("decimal(38,2)").alias("sales")
    )
    rate = F.lit(0)
    for since, percents in sorted(rates.items()):
        tier = F.lit(0)
        for least, percent in zip(tiers, percents):
            tier = F.when(F.col("sales") >= least, F.lit(Decimal(percent) / 100)).otherwise(tier)
        rate = F.when(F.col("month") >= F.lit(since).cast("date"), tier).otherwise(rate)
    named = employees.select(F.col("id").alias("seller_id"), "name", "region")
    rated = sold.withColumn("rate", rate.cast("decimal(5,4)")).join(named, "seller_id", "left")
    earned = F.round(F.col("sales").cast("decimal(30,2)") * F.col("rate"), 2).cast("decimal(38,2)")
    return rated.select("seller_id", "month", "name", "region", "sales", "rate", earned.alias("commission"))


REFUND_RATE_BY_REGION_SQL = """
WITH r AS (
  SELECT region, CAST(date_trunc('month', created_at) AS DATE) AS month, 1 AS o, (status = 'CANCELLED')::INT AS oc, 0 AS s, 0 AS sr
  FROM shop_orders
  UNION ALL
  SELECT e.region, CAST(date_trunc('month', t.sale_date) AS DATE), 0, 0, 1, (t.status = 'REFUNDED')::INT
  FROM sales_transactions t LEFT JOIN employees e ON e.id = t.salesperson_id),
g AS (SELECT region, month, sum(o)::BIGINT AS o, coalesce(sum(oc), 0)::BIGINT AS oc, sum(s)::BIGINT AS s,
             coalesce(sum(sr), 0)::BIGINT AS sr FROM r GROUP BY ALL)
SELECT region, month, o AS orders_count, oc AS cancelled_orders,
       CASE WHEN o > 0 THEN round((oc * 100)::DECIMAL(18,8) / o, 2)::DECIMAL(5,2) END AS cancelled_percent,
       s AS sales_count, sr AS refunded_sales,
       CASE WHEN s > 0 THEN round((sr * 100)::DECIMAL(18,8) / s, 2)::DECIMAL(5,2) END AS refunded_percent
FROM g
"""

SELLER_COMMISSION_SQL = """
WITH t(since, upto, least, rate) AS (VALUES
  (DATE '2023-01-01', DATE '2023-10-01', 0, 0.0100), (DATE '2023-01-01', DATE '2023-10-01', 1000, 0.0200),
  (DATE '2023-01-01', DATE '2023-10-01', 10000, 0.0300), (DATE '2023-01-01', DATE '2023-10-01', 100000, 0.0450),
  (DATE '2023-01-01', DATE '2023-10-01', 1000000, 0.0600),
  (DATE '2023-10-01', DATE '2024-07-01', 0, 0.0150), (DATE '2023-10-01', DATE '2024-07-01', 1000, 0.0220),
  (DATE '2023-10-01', DATE '2024-07-01', 10000, 0.0350), (DATE '2023-10-01', DATE '2024-07-01', 100000, 0.0450),
  (DATE '2023-10-01', DATE '2024-07-01', 1000000, 0.0550),
  (DATE '2024-07-01', DATE '9999-01-01', 0, 0.0120), (DATE '2024-07-01', DATE '9999-01-01', 1000, 0.0250),
  (DATE '2024-07-01', DATE '9999-01-01', 10000, 0.0350), (DATE '2024-07-01', DATE '9999-01-01', 100000, 0.0500),
  (DATE '2024-07-01', DATE '9999-01-01', 1000000, 0.0600)),
s AS (SELECT salesperson_id AS seller_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(amount) AS sales
      FROM sales_transactions WHERE status = 'COMPLETED' GROUP BY ALL),
r AS (SELECT s.*, coalesce((SELECT arg_max(t.rate, t.least) FROM t WHERE s.month >= t.since AND s.month < t.upto
                            AND s.sales >= t.least), 0)::DECIMAL(5,4) AS rate FROM s)
SELECT r.seller_id, r.month, e.name, e.region, r.sales::DECIMAL(38,2) AS sales, r.rate,
       round(r.sales::DECIMAL(20,2) * r.rate, 2)::DECIMAL(38,2) AS commission
FROM r LEFT JOIN employees e ON e.id = r.seller_id
"""

SELLER_RANKING_SQL = f"""
WITH s AS (
  SELECT t.salesperson_id AS seller_id, e.name, e.region, sum(t.amount) AS total_sales, count(*) AS transaction_count
  FROM sales_transactions t JOIN employees e ON e.id = t.salesperson_id
  WHERE t.status = 'COMPLETED' GROUP BY 1, 2, 3 HAVING sum(t.amount) > 0)
SELECT seller_id, name, region, total_sales::DECIMAL(38,2) AS total_sales, transaction_count,
  CAST(rank() OVER (PARTITION BY region ORDER BY total_sales DESC) AS INTEGER) AS region_rank,
  CAST(dense_rank() OVER (PARTITION BY region ORDER BY total_sales DESC) AS INTEGER) AS dense_rank,
  CAST(row_number() OVER (PARTITION BY region ORDER BY total_sales DESC, seller_id) AS INTEGER) AS row_number,
  {_r4x100('total_sales / sum(total_sales) OVER ()')} AS market_share_percent
FROM s
"""

TOP_SELLERS_SQL = f"SELECT * FROM ({SELLER_RANKING_SQL}) ORDER BY total_sales DESC, seller_id LIMIT 10"

RANKING_VIOLATIONS_SQL = f"""
SELECT seller_id, 'RANK_ORDER' AS reason FROM ({SELLER_RANKING_SQL})
WHERE NOT (dense_rank <= region_rank AND region_rank <= row_number)
UNION ALL
SELECT seller_id, 'NEGATIVE_SALES' FROM ({SELLER_RANKING_SQL}) WHERE total_sales < 0
"""

SELLER_VS_REGION_SQL = """
WITH j AS (
  SELECT e.id AS seller_id, e.region, t.id AS tx, t.status, t.amount
  FROM employees e LEFT JOIN sales_transactions t ON t.salesperson_id = e.id),
k AS (
  SELECT seller_id, region, count(tx) AS any_tx,
         coalesce(sum(amount) FILTER (WHERE status = 'COMPLETED' OR status IS NULL), 0)::DECIMAL(38,2) AS total_sales
  FROM j GROUP BY seller_id, region
  HAVING count(tx) = 0 OR count(*) FILTER (WHERE status = 'COMPLETED' OR status IS NULL) > 0),
m AS (SELECT *, avg(total_sales) OVER (PARTITION BY region) AS ravg FROM k)
SELECT seller_id, region, total_sales,
  CASE WHEN ravg <> 0 THEN round((total_sales * 100 / ravg)::DECIMAL(38,8), 2)::DECIMAL(38,2) END AS percent_of_region_avg,
  CAST(rank() OVER (PARTITION BY region ORDER BY total_sales DESC) AS INTEGER) AS region_rank,
  CAST(dense_rank() OVER (PARTITION BY region ORDER BY total_sales DESC) AS INTEGER) AS dense_rank,
  CAST(row_number() OVER (PARTITION BY region ORDER BY total_sales DESC, seller_id) AS INTEGER) AS row_number
FROM m WHERE any_tx > 0
"""

SELLER_QUARTILE_SQL = """
WITH s AS (
  SELECT t.salesperson_id AS seller_id, e.region, sum(t.amount) AS total_sales
  FROM sales_transactions t JOIN employees e ON e.id = t.salesperson_id
  WHERE t.status = 'COMPLETED' GROUP BY 1, 2 HAVING sum(t.amount) > 0),
q AS (SELECT *, CAST(ntile(4) OVER (ORDER BY total_sales DESC, seller_id) AS INTEGER) AS quartile FROM s)
SELECT seller_id, region, total_sales::DECIMAL(38,2) AS total_sales, quartile,
       CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS quartile_rank
FROM q WHERE quartile = 1
"""

DAILY_RUNNING_TOTALS_SQL = f"""
WITH d AS (
  SELECT sale_date, sum(amount) AS daily, count(*) AS transaction_count, sum(amount) / count(amount) AS mean_sale
  FROM sales_transactions
  WHERE status = 'COMPLETED' AND sale_date >= DATE '2024-12-02' AND sale_date < DATE '2025-01-01'
  GROUP BY sale_date)
SELECT sale_date, daily::DECIMAL(38,2) AS daily_sales,
  (sum(daily) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38,2) AS cumulative_sales,
  transaction_count, round(mean_sale::DECIMAL(38,8), 2)::DECIMAL(38,2) AS avg_sale,
  CASE WHEN lag(daily) OVER (ORDER BY sale_date) > 0
       THEN {_r4x100('(daily - lag(daily) OVER (ORDER BY sale_date)) / lag(daily) OVER (ORDER BY sale_date)')}
       ELSE 0 END::DECIMAL(38,2) AS growth_percent
FROM d
"""
