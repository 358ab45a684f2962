"""Projections, filters and keyed lookups over users, products and orders.

Lookups take their keys as a DataFrame and use semi joins, so one job
answers any number of keys and Spark picks the join strategy by size.

The customer lookups take ``compat=True`` for callers that still expect
positions: in place of its id, each user gets its place by id, counted over
all users by :func:`list_users` and :func:`users_by_id` and over the users
found by the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import day_start, next_day_start
from shoplens.operators.base import check_limit, distinct_lines
from shoplens.operators.ordering import running_order

USER_SUMMARY = ["id", "name", "email", "created_at"]


def _places(users: DataFrame) -> DataFrame:
    """Users with their place in id order, from 1, as ``id``."""
    return running_order(users.select(*USER_SUMMARY), [F.col("id").asc()], position="_place").withColumn("id", F.col("_place")).drop("_place")


def list_users(users: DataFrame, compat: bool = False) -> DataFrame:
    """Every user with id, name, email and creation time, newest first (NULL times first)."""
    users = _places(users) if compat else users
    return users.select(*USER_SUMMARY).orderBy(F.col("created_at").desc_nulls_first(), F.col("id").asc())


def users_by_id(users: DataFrame, ids: DataFrame, key: str = "id", compat: bool = False) -> DataFrame:
    """Users whose id is in ``ids[key]``; repeated keys count once, unknown keys give nothing."""
    users = _places(users) if compat else users
    # A NULL key fails the job when it is met, without a separate pass over the keys.
    keys = ids.select(
        F.when(F.col(key).isNull(), F.raise_error(F.lit("a user id to look up is NULL")))
        .otherwise(F.col(key))
        .alias("id")
    )
    return users.join(keys, "id", "left_semi")


def users_by_email(users: DataFrame, emails: DataFrame, key: str = "email", active_only: bool = True,
                   compat: bool = False) -> DataFrame:
    """Users whose email equals a key exactly (case, spaces and Unicode all count)."""
    found = users.join(emails.select(F.col(key).alias("email")), "email", "left_semi")
    if active_only:
        found = found.filter(F.col("is_active"))
    return (_places(found) if compat else found).select("id", "name", "email")


def users_registered_after(users: DataFrame, date="2024-07-01", compat: bool = False) -> DataFrame:
    """Users created strictly after the given day's midnight, newest first."""
    found = users.filter(F.col("created_at") > day_start(date))
    return (
        (_places(found) if compat else found)
        .select(*USER_SUMMARY)
        .orderBy(F.col("created_at").desc(), F.col("id").asc())
    )


def users_name_like(users: DataFrame, part: str = "a_e", compat: bool = False) -> DataFrame:
    """Users whose name matches ``LIKE '%part%'``; ``%`` and ``_`` in ``part`` stay wildcards."""
    found = users.filter(F.col("name").like(f"%{part}%"))
    return (_places(found) if compat else found).select("id", "name", "email")


def count_users(users: DataFrame) -> DataFrame:
    return users.agg(F.count("id").alias("user_count"))


def user_orders_page(orders: DataFrame, limit: int = 10, offset: int = 20) -> DataFrame:
    """For every user, one page of its orders, newest first.

    The row-number filter lets Spark keep only the top ``offset + limit``
    rows per user on the map side before the shuffle, so a user with a huge
    order history never lands whole in one task.
    """
    check_limit(limit)
    if offset < 0:
        raise ValueError(f"offset must not be negative: {offset}")
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (
        orders.select(
            "user_id",
            F.col("id").alias("order_id"),
            F.row_number().over(w).alias("position"),
            "created_at",
            "total_amount",
            "status",
        )
        .filter((F.col("position") <= offset + limit) & (F.col("position") > offset))
    )


def products_in_price_range(
    products: DataFrame, categories: DataFrame, category_id: int = 14, lo=100, hi=1000, limit: int = 50
) -> DataFrame:
    """A category's products priced in [lo, hi], with the category name, cheapest first."""
    check_limit(limit)
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (
        products.filter((F.col("category_id") == category_id) & F.col("price").between(lo, hi))
        .join(cats, "category_id")
        .select("id", "sku", "name", "price", "category_name")
        .orderBy(F.col("price").asc(), F.col("id").asc())
        .limit(limit)
    )


def count_products_in_range(products: DataFrame, category_id: int = 14, lo=100, hi=1000) -> DataFrame:
    return products.filter((F.col("category_id") == category_id) & F.col("price").between(lo, hi)).agg(
        F.count(F.lit(1)).alias("product_count")
    )


def search_table(
    df: DataFrame,
    text: str | None = None,
    text_columns=("name", "description"),
    filters: dict | None = None,
    date_column: str = "created_at",
    date_from=None,
    date_to=None,
    sort=(("price", False), ("id", True)),
    page: int = 1,
    page_size: int = 20,
    columns=None,
) -> DataFrame:
    """Filtered, sorted, paged search.

    ``text`` matches as a case-insensitive substring of any ``text_columns``;
    ``filters`` maps a column to a value or a list of values; dates are
    inclusive days. Only the first ``page * page_size`` rows in sort order are
    kept before numbering, so the final window runs over one page's worth.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    cond = F.lit(True)
    if text:
        needle = text.lower()
        hit = F.lit(False)
        for c in text_columns:
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        cond = cond & hit
    for c, v in (filters or {}).items():
        cond = cond & (F.col(c).isin(list(v)) if isinstance(v, (list, tuple, set)) else (F.col(c) == v))
    if date_from is not None:
        cond = cond & (F.col(date_column) >= day_start(date_from))
    if date_to is not None:
        cond = cond & (F.col(date_column) < next_day_start(date_to))
    order = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in sort]
    head = df.filter(cond).orderBy(*order).limit(page * page_size)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    out = numbered.filter(F.col("position") > (page - 1) * page_size)
    return out.select(*(columns or df.columns), "position")


def search_products(products: DataFrame, text="lamp", categories=(43, 44), date_from="2023-06-01",
                    date_to="2024-06-30", page: int = 2, page_size: int = 20) -> DataFrame:
    return search_table(
        products,
        text=text,
        filters={"category_id": list(categories)},
        date_from=date_from,
        date_to=date_to,
        page=page,
        page_size=page_size,
        columns=["id", "name", "price", "category_id", "created_at"],
    )


def order_details(orders: DataFrame, order_items: DataFrame, products: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Header and lines of the given orders with product name, SKU and stock (NULL stock as 0)."""
    heads = orders.join(order_ids.select(F.col("order_id").alias("id")), "id", "left_semi")
    lines = distinct_lines(order_items)
    prods = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku", "stock_quantity"
    )
    return (
        heads.select(F.col("id").alias("order_id"), "user_id", "total_amount", "status")
        .join(lines.select(F.col("id").alias("item_id"), "order_id", "product_id", "quantity", "price"), "order_id")
        .join(prods, "product_id")
        .select(
            "order_id",
            "user_id",
            "total_amount",
            "status",
            "item_id",
            "product_id",
            "product_name",
            "sku",
            F.col("price").alias("unit_price"),
            "quantity",
            (F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("line_total"),
            F.coalesce(F.col("stock_quantity"), F.lit(0)).alias("stock"),
        )
    )


LIST_USERS_SQL = "SELECT id, name, email, created_at FROM shop_users ORDER BY created_at DESC NULLS FIRST, id"

USERS_BY_ID_SQL = "SELECT * FROM shop_users WHERE id IN (SELECT user_id FROM reviews)"

USERS_BY_EMAIL_SQL = """
SELECT id, name, email FROM shop_users
WHERE is_active AND email IN (SELECT email FROM shop_users WHERE id IN (SELECT user_id FROM accounts))
"""

USERS_REGISTERED_AFTER_SQL = """
SELECT id, name, email, created_at FROM shop_users WHERE created_at > TIMESTAMP '2024-07-01 00:00:00'
ORDER BY created_at DESC, id
"""

USERS_NAME_LIKE_SQL = "SELECT id, name, email FROM shop_users WHERE name LIKE '%a_e%'"

COUNT_USERS_SQL = "SELECT count(id) AS user_count FROM shop_users"

USER_ORDERS_PAGE_SQL = """
SELECT * FROM (
  SELECT user_id, id AS order_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
         created_at, total_amount, status
  FROM shop_orders) WHERE position BETWEEN 21 AND 30
"""

PRODUCTS_IN_PRICE_RANGE_SQL = """
SELECT p.id, p.sku, p.name, p.price, c.name AS category_name
FROM products p JOIN categories c ON c.id = p.category_id
WHERE p.category_id = 14 AND p.price BETWEEN 100 AND 1000
ORDER BY p.price, p.id LIMIT 50
"""

COUNT_PRODUCTS_IN_RANGE_SQL = """
SELECT count(*) AS product_count FROM products WHERE category_id = 14 AND price BETWEEN 100 AND 1000
"""

SEARCH_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT id, name, price, category_id, created_at,
         CAST(row_number() OVER (ORDER BY price DESC, id) AS INTEGER) AS position
  FROM products
  WHERE (coalesce(contains(lower(name), 'lamp'), false) OR coalesce(contains(lower(description), 'lamp'), false))
    AND category_id IN (43, 44)
    AND created_at >= TIMESTAMP '2023-06-01' AND created_at < TIMESTAMP '2024-07-01')
WHERE position BETWEEN 21 AND 40
"""

ORDER_DETAILS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT o.id AS order_id, o.user_id, o.total_amount, o.status, l.id AS item_id, l.product_id,
       p.name AS product_name, p.sku, l.price AS unit_price, l.quantity,
       (l.price * l.quantity)::DECIMAL(38,2) AS line_total, coalesce(p.stock_quantity, 0) AS stock
FROM shop_orders o JOIN lines l ON l.order_id = o.id JOIN products p ON p.id = l.product_id
WHERE o.status = 'PENDING'
"""
