"""Order and customer aggregation reports.

Every report aggregates orders per user (or product) first and only then
joins the much smaller result to names and tiers. Per-user aggregation is a
partial-then-final hash aggregate, so a user with a large share of all
orders is combined on the map side and never skews one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_of_ts, day_start, months_back, next_day_start
from shoplens.functions.numeric import WIDE_MONEY, mean_half_up, ratio_half_up
from shoplens.operators.base import check_limit, distinct_lines, with_scalars
from shoplens.operators.ordering import running_order


def spend_per_user(orders: DataFrame) -> DataFrame:
    """Per user with orders: order count, sum and count of non-NULL amounts, last order time."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total_amount").alias("amount_sum"),
        F.count("total_amount").alias("amount_count"),
        F.max("created_at").alias("last_purchase"),
    )


def _positions_as_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Replace ``key`` by the row's 1-based position in ``order`` (global order, no single-task window)."""
    numbered = running_order(df, order, position="_pos")
    return numbered.select(*[F.col("_pos").cast("bigint").alias(key) if c == key else F.col(c) for c in df.columns])


def _customer_type(spent: Column, vip_above=50000, regular_from=10000) -> Column:
    whole = F.floor(spent)
    return F.when(whole > vip_above, "VIP").when(whole >= regular_from, "REGULAR").otherwise("NEW")


def user_order_analytics(orders: DataFrame, vip_above=50000, regular_from=10000, compat: bool = False) -> DataFrame:
    """Per user with orders: count, spend, mean order and a class on the whole part of spend.

    ``compat=True`` puts the row's position in the report in place of the
    user id, as the legacy report did.
    """
    spent = F.coalesce(F.col("amount_sum"), F.lit(0)).cast(WIDE_MONEY)
    order = [F.col("total_spent").desc(), F.col("user_id").asc()]
    out = (
        spend_per_user(orders)
        .select(
            "user_id",
            "orders_count",
            spent.alias("total_spent"),
            mean_half_up(F.col("amount_sum"), F.col("amount_count")).alias("avg_order_value"),
        )
        .withColumn("customer_type", _customer_type(F.col("total_spent"), vip_above, regular_from))
    )
    if compat:
        return _positions_as_key(out, "user_id", order).orderBy("user_id")
    return out.orderBy(*order)


def top_customers(orders: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` rows of :func:`user_order_analytics`."""
    check_limit(limit)
    return user_order_analytics(orders).limit(limit)


def monthly_order_stats(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order per calendar month of creation, newest first."""
    return (
        orders.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("total_amount").alias("s"),
            F.count("total_amount").alias("n"),
        )
        .select(
            "year",
            "month",
            "orders_count",
            F.col("s").cast(WIDE_MONEY).alias("monthly_revenue"),
            mean_half_up(F.col("s"), F.col("n")).alias("avg_order_value"),
        )
        .orderBy(F.col("year").desc(), F.col("month").desc())
    )


def users_with_total_above(orders: DataFrame, users: DataFrame, min_total=20000, compat: bool = False) -> DataFrame:
    """Known users whose total spend is strictly above ``min_total``.

    ``compat=True`` puts the row's position in place of the user id.
    """
    big = spend_per_user(orders).filter(F.col("amount_sum") > min_total)
    order = [F.col("total_spent").desc(), F.col("user_id").asc()]
    out = big.join(users.select(F.col("id").alias("user_id"), "name", "email"), "user_id").select(
        "user_id",
        "name",
        "email",
        F.col("orders_count").alias("order_count"),
        F.col("amount_sum").cast(WIDE_MONEY).alias("total_spent"),
    )
    if compat:
        return _positions_as_key(out, "user_id", order).orderBy("user_id")
    return out.orderBy(*order)


def users_with_order_count(orders: DataFrame, users: DataFrame, compat: bool = False) -> DataFrame:
    """Every user with order count and spend, zero when there are none.

    ``compat=True`` numbers the users 1, 2, ... in user id order in place of
    their ids.
    """
    out = users.select(F.col("id").alias("user_id"), "name").join(spend_per_user(orders), "user_id", "left").select(
        "user_id",
        "name",
        F.coalesce(F.col("orders_count"), F.lit(0)).alias("order_count"),
        F.coalesce(F.col("amount_sum"), F.lit(0)).cast(WIDE_MONEY).alias("total_spent"),
    )
    return _positions_as_key(out, "user_id", [F.col("user_id").asc()]) if compat else out


def top_selling_products(products: DataFrame, order_items: DataFrame, limit: int = 100,
                         compat: bool = False) -> DataFrame:
    """Products by units sold with their distinct order count; unsold products count as zero.

    Lines are first reduced to one row per (order, product) inside the
    order_id partitions made by the de-duplication, then summed per product
    with map-side combining, so a product on a tenth of all lines is cheap.
    ``compat=True`` puts the row's position (1 to ``limit``) in place of the
    product id.
    """
    check_limit(limit)
    per_order = (
        distinct_lines(order_items)
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("q"))
    )
    per_product = per_order.groupBy("product_id").agg(
        F.sum("q").alias("units_sold"), F.count(F.lit(1)).alias("order_count")
    )
    order = [F.col("units_sold").desc(), F.col("product_id").asc()]
    top = (
        products.select(F.col("id").alias("product_id"), "name")
        .join(per_product, "product_id", "left")
        .select(
            "product_id",
            "name",
            F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
            F.coalesce(F.col("order_count"), F.lit(0)).alias("order_count"),
        )
        .orderBy(*order)
        .limit(limit)
    )
    if compat:
        # At most `limit` rows: numbering them is a small sort.
        numbered = top.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
        return numbered.select(F.col("_pos").cast("bigint").alias("product_id"), "name", "units_sold", "order_count")
    return top


def city_top_buyers(
    users: DataFrame,
    orders: DataFrame,
    city: str = "Northbridge",
    start="2024-01-01",
    min_orders: int = 3,
    limit: int = 20,
    as_of="2025-01-01",
    status: str = "DELIVERED",
) -> DataFrame:
    """A city's users with more than ``min_orders`` orders of ``status`` since ``start``, by spend."""
    check_limit(limit)
    city_users = users.filter(F.col("city") == city).select(F.col("id").alias("user_id"), "name")
    recent = orders.filter(
        (F.col("status") == status) & (F.col("created_at") >= day_start(start)) & (F.col("created_at") < as_of_ts(as_of))
    ).join(city_users.select("user_id"), "user_id", "left_semi")
    per_user = spend_per_user(recent).filter(F.col("orders_count") > min_orders)
    return (
        per_user.join(city_users, "user_id")
        .select(
            "user_id",
            "name",
            F.col("orders_count").alias("order_count"),
            F.col("amount_sum").cast(WIDE_MONEY).alias("total_spent"),
            mean_half_up(F.col("amount_sum"), F.col("amount_count")).alias("avg_order"),
        )
        .orderBy(F.col("total_spent").desc_nulls_last(), F.col("user_id").asc())
        .limit(limit)
    )


def region_status_summary(
    orders: DataFrame,
    regions=("NORTHMARK", "EASTVALE"),
    statuses=("COMPLETED", "DELIVERED"),
    start="2024-01-01",
    end="2024-06-30",
) -> DataFrame:
    """Per region and status: count, revenue, mean, first and last order; the end day is whole."""
    return (
        orders.filter(
            F.col("region").isin(list(regions))
            & F.col("status").isin(list(statuses))
            & (F.col("created_at") >= day_start(start))
            & (F.col("created_at") < next_day_start(end))
        )
        .groupBy("region", "status")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("total_amount").alias("s"),
            F.count("total_amount").alias("n"),
            F.min("created_at").alias("first_order"),
            F.max("created_at").alias("last_order"),
        )
        .select(
            "region",
            "status",
            "orders_count",
            F.col("s").cast(WIDE_MONEY).alias("revenue"),
            mean_half_up(F.col("s"), F.col("n")).alias("avg_order"),
            "first_order",
            "last_order",
        )
    )


def user_statistics(orders: DataFrame, user_ids: DataFrame, key: str = "user_id") -> DataFrame:
    """Order count, spend and mean order for each key; zeros for keys without orders."""
    keys = user_ids.select(F.col(key).alias("user_id")).distinct()
    zero = F.lit(0).cast(WIDE_MONEY)
    return keys.join(spend_per_user(orders), "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("orders_count"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.col("amount_sum").cast(WIDE_MONEY), zero).alias("total_spent"),
        F.coalesce(mean_half_up(F.col("amount_sum"), F.col("amount_count")), zero).alias("avg_order_value"),
    )


def vip_customers(users: DataFrame, orders: DataFrame, multiplier: int = 3, limit: int = 100) -> DataFrame:
    """Users whose spend exceeds ``multiplier`` times the mean spend of users with orders.

    The bar and the overall mean order come from one global aggregate (a
    single row, broadcast); the comparison is cross-multiplied so it is exact.
    """
    check_limit(limit)
    per_user = spend_per_user(orders)
    stats = per_user.agg(
        F.sum("amount_sum").alias("spend_total"),
        F.count("amount_sum").alias("spenders"),
        F.sum("amount_sum").alias("all_amounts"),
        F.sum("amount_count").alias("all_count"),
    )
    vip = per_user.transform(with_scalars, stats).filter(
        F.col("amount_sum") * F.col("spenders") > F.col("spend_total") * F.lit(multiplier)
    )
    return (
        vip.join(users.select(F.col("id").alias("user_id"), "name", "customer_tier"), "user_id")
        .select(
            "user_id",
            "name",
            "customer_tier",
            F.col("amount_sum").cast(WIDE_MONEY).alias("total_spent"),
            F.col("orders_count").alias("order_count"),
            mean_half_up(F.col("amount_sum"), F.col("amount_count")).alias("avg_order"),
            mean_half_up(F.col("all_amounts"), F.col("all_count")).alias("overall_avg_order"),
            "last_purchase",
        )
        .orderBy(F.col("total_spent").desc(), F.col("user_id").asc())
        .limit(limit)
    )


def tier_activity(users: DataFrame, orders: DataFrame, tier: str = "GOLD", months: int = 3, as_of="2025-01-01") -> DataFrame:
    """Distinct buyers and revenue of one tier in the trailing window; revenue 0 when empty."""
    members = users.filter(F.col("customer_tier") == tier).select(F.col("id").alias("user_id"))
    window = orders.filter((F.col("created_at") >= months_back(as_of, months)) & (F.col("created_at") < as_of_ts(as_of)))
    return window.join(members, "user_id", "left_semi").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(WIDE_MONEY).alias("revenue"),
    )


def upsell_candidates(users: DataFrame, orders: DataFrame, target_tier: str = "GOLD", limit: int = 100) -> DataFrame:
    """Users of other tiers whose spend lies strictly between 70% and 100% of the target tier's mean.

    With S and N the target tier's spend total and buyer count, the band
    ``0.7 S/N < spend < S/N`` and the gap thresholds are cross-multiplied so
    no rounded mean decides membership.
    """
    check_limit(limit)
    spend = spend_per_user(orders).select("user_id", F.col("amount_sum").alias("spend"))
    tiered = spend.join(users.select(F.col("id").alias("user_id"), "customer_tier"), "user_id")
    target = tiered.filter(F.col("customer_tier") == target_tier).agg(
        F.sum("spend").alias("S"), F.count("spend").alias("N")
    )
    gap_num = F.col("S") - F.col("spend") * F.col("N")  # gap = gap_num / N
    cands = (
        tiered.filter(F.col("customer_tier").isNotNull() & (F.col("customer_tier") != target_tier))
        .transform(with_scalars, target)
        .filter((F.col("S") * 7 < F.col("spend") * F.col("N") * 10) & (F.col("spend") * F.col("N") < F.col("S")))
    )
    return (
        cands.select(
            "user_id",
            "customer_tier",
            F.col("spend").cast(WIDE_MONEY).alias("total_spent"),
            mean_half_up(F.col("S"), F.col("N")).alias("target_mean"),
            ratio_half_up(gap_num, F.col("N")).alias("gap"),
            ratio_half_up(gap_num * 3, F.col("N") * 10).alias("potential"),
            F.when(gap_num < F.col("N") * 1000, 90).when(gap_num < F.col("N") * 5000, 75).otherwise(60).alias("confidence"),
        )
        .orderBy(F.col("total_spent").desc(), F.col("user_id").asc())
        .limit(limit)
    )


def _hu(expr: str) -> str:
    """DuckDB text for rounding an expression half up to 2 places as DECIMAL(38,2)."""
    return f"round(({expr})::DECIMAL(38,8), 2)::DECIMAL(38,2)"


USER_ORDER_ANALYTICS_SQL = f"""
SELECT user_id, count(*) AS orders_count, coalesce(sum(total_amount), 0)::DECIMAL(38,2) AS total_spent,
       {_hu('sum(total_amount) / count(total_amount)')} AS avg_order_value,
       CASE WHEN floor(coalesce(sum(total_amount), 0)) > 50000 THEN 'VIP'
            WHEN floor(coalesce(sum(total_amount), 0)) >= 10000 THEN 'REGULAR' ELSE 'NEW' END AS customer_type
FROM shop_orders GROUP BY user_id ORDER BY total_spent DESC, user_id
"""

TOP_CUSTOMERS_SQL = f"SELECT * FROM ({USER_ORDER_ANALYTICS_SQL}) ORDER BY total_spent DESC, user_id LIMIT 100"

MONTHLY_ORDER_STATS_SQL = f"""
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       count(*) AS orders_count, sum(total_amount)::DECIMAL(38,2) AS monthly_revenue,
       {_hu('sum(total_amount) / count(total_amount)')} AS avg_order_value
FROM shop_orders GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
"""

USERS_WITH_TOTAL_ABOVE_SQL = """
SELECT o.user_id, u.name, u.email, count(*) AS order_count, sum(o.total_amount)::DECIMAL(38,2) AS total_spent
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
GROUP BY o.user_id, u.name, u.email HAVING sum(o.total_amount) > 20000
ORDER BY total_spent DESC, user_id
"""

USERS_WITH_ORDER_COUNT_SQL = """
SELECT u.id AS user_id, u.name, count(o.id) AS order_count, coalesce(sum(o.total_amount), 0)::DECIMAL(38,2) AS total_spent
FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.id GROUP BY u.id, u.name
"""

TOP_SELLING_PRODUCTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT p.id AS product_id, p.name, coalesce(sum(l.quantity), 0)::BIGINT AS units_sold,
       count(DISTINCT l.order_id) AS order_count
FROM products p LEFT JOIN lines l ON l.product_id = p.id
GROUP BY p.id, p.name ORDER BY units_sold DESC, product_id LIMIT 100
"""

CITY_TOP_BUYERS_SQL = f"""
SELECT o.user_id, u.name, count(*) AS order_count, sum(o.total_amount)::DECIMAL(38,2) AS total_spent,
       {_hu('sum(o.total_amount) / count(o.total_amount)')} AS avg_order
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
WHERE u.city = 'Northbridge' AND o.status = 'DELIVERED'
  AND o.created_at >= TIMESTAMP '2024-01-01' AND o.created_at < TIMESTAMP '2025-01-01'
GROUP BY o.user_id, u.name HAVING count(*) > 3
ORDER BY total_spent DESC NULLS LAST, user_id LIMIT 20
"""

REGION_STATUS_SUMMARY_SQL = f"""
SELECT region, status, count(*) AS orders_count, sum(total_amount)::DECIMAL(38,2) AS revenue,
       {_hu('sum(total_amount) / count(total_amount)')} AS avg_order,
       min(created_at) AS first_order, max(created_at) AS last_order
FROM shop_orders
WHERE region IN ('NORTHMARK', 'EASTVALE') AND status IN ('COMPLETED', 'DELIVERED')
  AND created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2024-07-01'
GROUP BY region, status
"""

USER_STATISTICS_SQL = f"""
WITH k AS (SELECT DISTINCT user_id FROM accounts)
SELECT k.user_id, count(o.id) AS total_orders, coalesce(sum(o.total_amount), 0)::DECIMAL(38,2) AS total_spent,
       coalesce({_hu('sum(o.total_amount) / count(o.total_amount)')}, 0)::DECIMAL(38,2) AS avg_order_value
FROM k LEFT JOIN shop_orders o ON o.user_id = k.user_id GROUP BY k.user_id
"""

VIP_CUSTOMERS_SQL = f"""
WITH s AS (SELECT user_id, sum(total_amount) AS spend, count(*) AS n, count(total_amount) AS na,
                  max(created_at) AS last_purchase FROM shop_orders GROUP BY user_id),
bar AS (SELECT avg(spend) AS m FROM s),
overall AS (SELECT sum(total_amount) / count(total_amount) AS a FROM shop_orders)
SELECT s.user_id, u.name, u.customer_tier, s.spend::DECIMAL(38,2) AS total_spent, s.n AS order_count,
       {_hu('s.spend / s.na')} AS avg_order, {_hu('overall.a')} AS overall_avg_order, s.last_purchase
FROM s JOIN shop_users u ON u.id = s.user_id, bar, overall
WHERE s.spend * (SELECT count(spend) FROM s) > 3 * (SELECT sum(spend) FROM s)
ORDER BY total_spent DESC, s.user_id LIMIT 100
"""

TIER_ACTIVITY_SQL = """
SELECT count(DISTINCT o.user_id) AS buyers, coalesce(sum(o.total_amount), 0)::DECIMAL(38,2) AS revenue
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
WHERE u.customer_tier = 'GOLD' AND o.created_at >= TIMESTAMP '2024-10-01' AND o.created_at < TIMESTAMP '2025-01-01'
"""

UPSELL_CANDIDATES_SQL = f"""
WITH s AS (SELECT o.user_id, u.customer_tier, sum(o.total_amount) AS spend
           FROM shop_orders o JOIN shop_users u ON u.id = o.user_id GROUP BY o.user_id, u.customer_tier),
t AS (SELECT sum(spend) AS S, count(spend) AS N FROM s WHERE customer_tier = 'GOLD')
SELECT user_id, customer_tier, spend::DECIMAL(38,2) AS total_spent,
       {_hu('S / N')} AS target_mean,
       {_hu('(S - spend * N) / N')} AS gap,
       {_hu('(S - spend * N) * 3 / (N * 10)')} AS potential,
       CASE WHEN S - spend * N < N * 1000 THEN 90 WHEN S - spend * N < N * 5000 THEN 75 ELSE 60 END AS confidence
FROM s, t
WHERE customer_tier IS NOT NULL AND customer_tier <> 'GOLD' AND S * 7 < spend * N * 10 AND spend * N < S
ORDER BY total_spent DESC, user_id LIMIT 100
"""
