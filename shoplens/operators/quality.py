"""Data quality: column backfills, constraint audits and table profiles.

The audit checks the declared constraints of the shop tables over whole
tables at once instead of row by row on insert: one row per violation with
the SQLSTATE a database would raise. NULL passes every rule except NOT NULL.
Uniqueness groups by the value (map-side partial counts, so a value shared
by a third of the rows costs no more than any other) and reports every row
that shares a value; foreign keys are anti-joins against the parent keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.base import distinct_lines

NOT_NULL = "23502"
UNIQUE = "23505"
FOREIGN_KEY = "23503"
CHECK = "23514"
TOO_LONG = "22001"

# E.164-style phone numbers: optional '+', a non-zero digit, then 1 to 14 digits.
PHONE_PATTERN = r"^\+?[1-9][0-9]{1,14}$"


def backfill_columns(df: DataFrame, fills: dict[str, Column], types: dict[str, str] | None = None) -> DataFrame:
    """Replace NULLs of each column in ``fills`` by its expression; other values stay.

    A column that does not exist yet is added with the expression as its
    value. ``types`` casts the named columns after filling.
    """
    types = types or {}
    out = df
    for name, expr in fills.items():
        filled = F.coalesce(F.col(name), expr) if name in df.columns else expr
        out = out.withColumn(name, filled)
    for name, t in types.items():
        out = out.withColumn(name, F.col(name).cast(t))
    return out


def backfill_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Fill missing order dates, statuses, totals and discounts.

    ``order_date`` from the date of ``created_at``; ``status`` PENDING;
    ``total_amount`` from the order's lines (price times quantity, each line
    id once; NULL without lines); ``discount_applied`` 0.00. Only orders with
    a NULL total need their lines, so the lines are reduced to those orders
    before they are de-duplicated and summed.
    """
    missing = orders.filter(F.col("total_amount").isNull()).select(F.col("id").alias("order_id"))
    lines = distinct_lines(order_items.join(missing, "order_id", "left_semi"))
    totals = lines.groupBy("order_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("_lines_total"))
    joined = orders.join(totals.withColumnRenamed("order_id", "id"), "id", "left")
    filled = backfill_columns(
        joined,
        {
            "order_date": F.to_date("created_at"),
            "status": F.lit("PENDING"),
            "total_amount": F.col("_lines_total"),
            "discount_applied": F.lit(0),
        },
        {"total_amount": "decimal(38,2)", "discount_applied": "decimal(38,2)"},
    )
    return filled.select(*orders.columns)


def order_total_mismatches(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose stored total disagrees with their lines.

    Lines count once per id (copies are dropped) as price times quantity.
    Issue NO_LINES for an order without lines, NO_TOTAL for a NULL total
    with lines, MISMATCH when both exist and differ. Lines are
    de-duplicated and summed per order before the join, so an order with
    very many lines adds one row to the join.
    """
    totals = distinct_lines(order_items).groupBy("order_id").agg(
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(38,2)").alias("lines_total"),
        F.count(F.lit(1)).alias("lines"),
    )
    joined = orders.select(F.col("id").alias("order_id"), "user_id", "status", "total_amount").join(
        totals, "order_id", "left")
    issue = (
        F.when(F.col("lines").isNull(), "NO_LINES")
        .when(F.col("total_amount").isNull(), "NO_TOTAL")
        .when(F.col("total_amount") != F.col("lines_total"), "MISMATCH")
    )
    return joined.select(
        "order_id", "user_id", "status", "total_amount", "lines_total",
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        (F.col("total_amount") - F.col("lines_total")).cast("decimal(38,2)").alias("difference"),
        issue.alias("issue"),
    ).filter(F.col("issue").isNotNull())


@dataclass
class Rule:
    """One or more declared constraints of a table and the rows that break them."""

    table: str
    failing: DataFrame  # row_id (the table's key), rule, sqlstate


def _broken(table: str, rows: DataFrame, name: str, state: str) -> Rule:
    return Rule(table, rows.select("row_id", F.lit(name).alias("rule"), F.lit(state).alias("sqlstate")))


def _row_rules(table: str, df: DataFrame, key: str, rules: dict[str, tuple[str, Column]]) -> Rule:
    """Rules that look at one row, all checked in one scan: name to SQLSTATE and what a bad row is."""
    broken = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(name).alias("rule"), F.lit(state).alias("sqlstate")))
        for name, (state, bad) in rules.items()
    ]))
    return Rule(table, df.select(F.col(key).alias("row_id"), F.inline(broken)))


def _unique_rule(table: str, df: DataFrame, key: str, name: str, value: Column) -> Rule:
    vals = df.select(F.col(key).alias("row_id"), value.alias("_v")).filter(F.col("_v").isNotNull())
    shared = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_v")
    return _broken(table, vals.join(shared, "_v", "left_semi"), name, UNIQUE)


def _fk_rule(table: str, df: DataFrame, key: str, name: str, column: str, parent: DataFrame) -> Rule:
    keys = parent.select(F.col("id").alias(column))
    child = df.select(F.col(key).alias("row_id"), column).filter(F.col(column).isNotNull())
    return _broken(table, child.join(keys, column, "left_anti"), name, FOREIGN_KEY)


def shop_rules(users: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame,
               reviews: DataFrame, accounts: DataFrame) -> list[Rule]:
    """The declared constraints of the shop tables."""
    return [
        _unique_rule("shop_users", users, "id", "email_unique", F.col("email")),
        _unique_rule("shop_users", users, "id", "email_lower_unique", F.lower("email")),
        _row_rules("shop_users", users, "id", {"phone_format": (CHECK, ~F.col("phone").rlike(PHONE_PATTERN))}),
        _row_rules("products", products, "id", {
            "name_not_null": (NOT_NULL, F.col("name").isNull()),
            "price_not_null": (NOT_NULL, F.col("price").isNull()),
            "name_length": (TOO_LONG, F.length("name") > 200),
            "sku_length": (TOO_LONG, F.length("sku") > 50),
        }),
        _unique_rule("products", products, "id", "sku_unique", F.col("sku")),
        _fk_rule("shop_orders", orders, "id", "user_exists", "user_id", users),
        _fk_rule("order_items", order_items, "id", "order_exists", "order_id", orders),
        _fk_rule("order_items", order_items, "id", "product_exists", "product_id", products),
        _row_rules("order_items", order_items, "id", {"quantity_positive": (CHECK, F.col("quantity") <= 0)}),
        _row_rules("reviews", reviews, "id", {"rating_range": (CHECK, ~F.col("rating").between(1, 5))}),
        _fk_rule("reviews", reviews, "id", "user_exists", "user_id", users),
        _fk_rule("reviews", reviews, "id", "product_exists", "product_id", products),
        _row_rules("accounts", accounts, "id", {"balance_non_negative": (CHECK, F.col("balance") < 0)}),
    ]


def check_constraints(rules: list[Rule]) -> DataFrame:
    """One row per violation: ``table_name, row_id, rule, sqlstate``; repeated rows once."""
    parts = [r.failing.select(F.lit(r.table).alias("table_name"), "row_id", "rule", "sqlstate") for r in rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns, schema text, files and bytes of one file-backed table.

    Rows and files come from one scan that reads no column data: the count
    per file groups on the hidden ``_metadata`` columns.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    per_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("file_size").alias("_bytes")
    )
    return per_file.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(schema).alias("schema"),
        "file_count",
        "total_bytes",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = profile_table(name, df)
        out = one if out is None else out.unionByName(one)
    return out


BACKFILL_ORDER_COLUMNS_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, price, quantity FROM order_items),
t AS (SELECT order_id, sum(price * quantity) AS total FROM l GROUP BY order_id)
SELECT o.id, o.user_id, CAST(coalesce(o.total_amount, t.total) AS DECIMAL(38,2)) AS total_amount,
       coalesce(o.status, 'PENDING') AS status, o.region, coalesce(o.order_date, CAST(o.created_at AS DATE)) AS order_date,
       o.created_at, o.sales_rep_id, o.promo_code, CAST(coalesce(o.discount_applied, 0) AS DECIMAL(38,2)) AS discount_applied
FROM shop_orders o LEFT JOIN t ON t.order_id = o.id
"""

ORDER_TOTAL_MISMATCHES_SQL = """
WITH l AS (SELECT DISTINCT id, order_id, price, quantity FROM order_items),
t AS (SELECT order_id, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS lines_total, count(*) AS lines
      FROM l GROUP BY order_id),
j AS (SELECT o.id AS order_id, o.user_id, o.status, o.total_amount, t.lines_total, coalesce(t.lines, 0) AS lines,
             CAST(o.total_amount - t.lines_total AS DECIMAL(38,2)) AS difference,
             CASE WHEN t.lines IS NULL THEN 'NO_LINES' WHEN o.total_amount IS NULL THEN 'NO_TOTAL'
                  WHEN o.total_amount <> t.lines_total THEN 'MISMATCH' END AS issue
      FROM shop_orders o LEFT JOIN t ON t.order_id = o.id)
SELECT * FROM j WHERE issue IS NOT NULL
"""

CONSTRAINT_AUDIT_SQL = r"""
WITH u AS (
  SELECT 'shop_users' AS table_name, id AS row_id, 'email_unique' AS rule, '23505' AS sqlstate FROM shop_users
  WHERE email IN (SELECT email FROM shop_users GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'shop_users', id, 'email_lower_unique', '23505' FROM shop_users
  WHERE lower(email) IN (SELECT lower(email) FROM shop_users GROUP BY lower(email) HAVING count(*) > 1)
  UNION ALL SELECT 'shop_users', id, 'phone_format', '23514' FROM shop_users
  WHERE NOT regexp_full_match(phone, '\+?[1-9][0-9]{1,14}')
  UNION ALL SELECT 'products', id, 'name_not_null', '23502' FROM products WHERE name IS NULL
  UNION ALL SELECT 'products', id, 'price_not_null', '23502' FROM products WHERE price IS NULL
  UNION ALL SELECT 'products', id, 'sku_unique', '23505' FROM products
  WHERE sku IN (SELECT sku FROM products GROUP BY sku HAVING count(*) > 1)
  UNION ALL SELECT 'products', id, 'name_length', '22001' FROM products WHERE length(name) > 200
  UNION ALL SELECT 'products', id, 'sku_length', '22001' FROM products WHERE length(sku) > 50
  UNION ALL SELECT 'shop_orders', id, 'user_exists', '23503' FROM shop_orders
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users)
  UNION ALL SELECT 'order_items', id, 'order_exists', '23503' FROM order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
  UNION ALL SELECT 'order_items', id, 'product_exists', '23503' FROM order_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'order_items', id, 'quantity_positive', '23514' FROM order_items WHERE quantity <= 0
  UNION ALL SELECT 'reviews', id, 'rating_range', '23514' FROM reviews WHERE rating NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'reviews', id, 'user_exists', '23503' FROM reviews
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users)
  UNION ALL SELECT 'reviews', id, 'product_exists', '23503' FROM reviews
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'accounts', id, 'balance_non_negative', '23514' FROM accounts WHERE balance < 0)
SELECT DISTINCT * FROM u
"""
