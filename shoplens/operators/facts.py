"""The wide sales table: every order line with what reports ask about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import money
from shoplens.operators.base import distinct_lines, spread
from shoplens.operators.hierarchy import walk_tree

SOUND = "SOUND"


def sales_lines(order_items: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame,
                categories: DataFrame, employees: DataFrame) -> DataFrame:
    """Every order line once, joined to order, customer, category root and the sales rep's unit.

    ``state`` is SOUND, or why the line is broken: UNKNOWN_ORDER,
    UNKNOWN_PRODUCT or NO_QUANTITY (zero or less). The root category is
    found at any depth, through inactive categories too; it is NULL where the
    way up ends at an unknown category or runs in a loop.
    """
    order = orders.select(
        F.col("id").alias("order_id"), "user_id", F.coalesce("order_date", F.to_date("created_at")).alias("day"),
        F.upper(F.trim("status")).alias("status"), "region", "sales_rep_id", F.lit(True).alias("_order"),
    )
    product = products.select(F.col("id").alias("product_id"), "category_id", F.lit(True).alias("_product"))
    roots = walk_tree(categories, "/", active_only=False).select(
        F.col("id").alias("category_id"), F.col("root_id").alias("root_category_id"))
    user = users.select(F.col("id").alias("user_id"), "customer_tier", "city")
    rep = employees.select(F.col("id").alias("sales_rep_id"), "organization_id")
    state = (
        F.when(F.col("_order").isNull(), "UNKNOWN_ORDER")
        .when(F.col("_product").isNull(), "UNKNOWN_PRODUCT")
        .when(F.coalesce(F.col("quantity") > 0, F.lit(False)), SOUND)
        .otherwise("NO_QUANTITY")
    )
    # What is known of an order or a product is joined to it first, and the lines pass the products while they are narrow.
    order = order.join(user, "user_id", "left").join(rep, "sales_rep_id", "left")
    product = product.join(roots, "category_id", "left")
    lines = distinct_lines(order_items).join(product, "product_id", "left").join(order, "order_id", "left")
    return lines.select(
        F.col("id").alias("line_id"), "order_id", "user_id", "product_id", "day", "status", "region", "customer_tier",
        "city", "category_id", "root_category_id", "organization_id", "quantity", "price",
        money(F.col("price") * F.col("quantity")).alias("amount"), state.alias("state"),
    )


DIMENSIONS = ["month", "region", "root_category_id", "customer_tier"]
SUBSETS = [tuple(c for i, c in enumerate(DIMENSIONS) if n >> i & 1) for n in range(1 << len(DIMENSIONS))]
# Sort orders among whose beginnings every subset occurs.
SORTS = [DIMENSIONS[i:] + DIMENSIONS[:i] for i in range(4)] + [DIMENSIONS[0::2], DIMENSIONS[1::2]]


def _count_once(rows: DataFrame, key: str, count: str) -> DataFrame:
    """Per combination of ``DIMENSIONS``, how many keys each of ``SUBSETS`` is to count there.

    A key with several combinations is counted, for each subset, at the first
    of those that look the same to it. So the counts add up to distinct
    counts in every grouping, and no row is repeated per grouping.
    """
    first = {}
    for order in SORTS:
        window = Window.partitionBy(key).orderBy(*order)
        new = F.row_number().over(window) == 1
        for i in range(len(order) + 1):
            if i:
                new = new | ~F.col(order[i - 1]).eqNullSafe(F.lag(order[i - 1]).over(window))
            first.setdefault(frozenset(order[:i]), new)
    marked = rows.withColumns({f"_{n}": first[frozenset(s)] for n, s in enumerate(SUBSETS)})
    return marked.groupBy(*DIMENSIONS).agg(F.array(*[F.count_if(f"_{n}") for n in range(len(SUBSETS))]).alias(count))


def sales_cube(lines: DataFrame, statuses=("COMPLETED", "DELIVERED")) -> DataFrame:
    """Sales with subtotals for every combination of ``DIMENSIONS``, from the sound lines of :func:`sales_lines`.

    ``dimensions`` names those a row is grouped by ('' for the grand total);
    the others are NULL, as may be a value itself. Orders and buyers are
    counted once per row, so these counts do not add up as the sums do. The
    lines are first reduced to one row per combination of all dimensions,
    which is what the 16 groupings repeat. Sums are taken where the lines are;
    only the keys to count are dealt out by order and buyer.
    """
    sold = lines.filter(F.col("status").isin(*statuses)).withColumn("month", F.trunc("day", "month"))
    rows = sold.count()
    sums = sold.groupBy(*DIMENSIONS).agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    orders = spread(sold.select("order_id", *DIMENSIONS), "order_id", rows).distinct()
    # Distinct before they are dealt by buyer: one who buys very often has no more rows than there are combinations.
    buyers = spread(sold.filter("user_id is not null").select("user_id", *DIMENSIONS).distinct(), "user_id", rows)
    finest = sums.unionByName(_count_once(orders, "order_id", "orders"), allowMissingColumns=True).unionByName(
        _count_once(buyers, "user_id", "customers"), allowMissingColumns=True)
    groupings = finest.select(F.inline(F.array(*[
        F.struct(
            F.lit(",".join(subset)).alias("dimensions"), *[F.when(F.lit(c in subset), F.col(c)).alias(c) for c in DIMENSIONS],
            F.col("orders")[n].alias("orders"), F.col("customers")[n].alias("customers"), "units", "revenue",
        ) for n, subset in enumerate(SUBSETS)
    ])))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return groupings.groupBy("dimensions", *DIMENSIONS).agg(
        total("orders").alias("orders_count"), total("customers").alias("customers_count"),
        total("units").alias("units"), money(total("revenue")).alias("revenue"),
    )


SALES_FACTS_SQL = """
WITH RECURSIVE tree AS (
  SELECT id, id AS root FROM categories WHERE parent_id IS NULL
  UNION ALL SELECT c.id, t.root FROM tree t JOIN categories c ON c.parent_id = t.id)
SELECT i.id AS line_id, i.order_id, o.user_id, i.product_id, coalesce(o.order_date, o.created_at::DATE) AS day,
       upper(trim(o.status)) AS status, o.region, u.customer_tier, u.city, p.category_id, t.root AS root_category_id,
       e.organization_id, i.quantity, i.price, i.price * i.quantity AS amount
FROM (SELECT DISTINCT ON (id) * FROM order_items) i JOIN shop_orders o ON o.id = i.order_id
JOIN products p ON p.id = i.product_id LEFT JOIN shop_users u ON u.id = o.user_id
LEFT JOIN tree t ON t.id = p.category_id LEFT JOIN employees e ON e.id = o.sales_rep_id
WHERE i.quantity > 0
"""

SALES_CUBE_SQL = f"""
WITH f AS ({SALES_FACTS_SQL}),
s AS (SELECT *, date_trunc('month', day)::DATE AS month FROM f WHERE status IN ('COMPLETED', 'DELIVERED'))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(root_category_id) = 0 THEN 'root_category_id' END,
                 CASE WHEN grouping(customer_tier) = 0 THEN 'customer_tier' END) AS dimensions,
       month, region, root_category_id, customer_tier, count(DISTINCT order_id) AS orders_count,
       count(DISTINCT user_id) AS customers_count, coalesce(sum(quantity), 0) AS units, coalesce(sum(amount), 0) AS revenue
FROM s GROUP BY CUBE (month, region, root_category_id, customer_tier)
"""
