"""Load raw shop tables into tables that keep every declared constraint."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.base import durable
from shoplens.operators.quality import CHECK, FOREIGN_KEY, PHONE_PATTERN, TOO_LONG, UNIQUE

NO_ID = -(2**63)  # stands for a missing id while rows are joined by it


@dataclass
class Constraints:
    """What a row of a table must keep; NULL passes."""

    broken: dict[str, Column] = field(default_factory=dict)  # SQLSTATE to what a bad row is
    parents: dict[str, str] = field(default_factory=dict)  # column to the table it refers to
    unique: Column | None = None


def shop_constraints() -> dict[str, Constraints]:
    """The shop's tables, parents before children."""
    long = (F.length("name") > 200) | F.coalesce(F.length("sku") > 50, F.lit(False))
    same = F.col("from_account_id") == F.col("to_account_id")
    return {
        "shop_users": Constraints({CHECK: ~F.col("phone").rlike(PHONE_PATTERN)}, unique=F.lower("email")),
        "products": Constraints({TOO_LONG: long}, unique=F.col("sku")),
        "shop_orders": Constraints(parents={"user_id": "shop_users"}),
        "accounts": Constraints({CHECK: F.col("balance") < 0}, {"user_id": "shop_users"}),
        "order_items": Constraints({CHECK: F.col("quantity") <= 0}, {"order_id": "shop_orders", "product_id": "products"}),
        "reviews": Constraints({CHECK: ~F.col("rating").between(1, 5)}, {"user_id": "shop_users", "product_id": "products"}),
        "transfers": Constraints({CHECK: (F.col("amount") <= 0) | same}, {"from_account_id": "accounts", "to_account_id": "accounts"}),
    }


def load_constrained(tables: dict[str, DataFrame], constraints: dict[str, Constraints]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows of each table that keep its constraints, and the refused rows with their SQLSTATE codes.

    A row whose parent is refused is refused too: tables are judged parents
    first, and children look for their parents among the rows that load. Of
    rows that keep everything else but share a unique value, the lowest id
    loads. Copies of a row (equal in id) load once. Refused rows come as
    ``table_name, row_id, sqlstates`` (distinct codes, sorted, comma-joined).
    """
    loaded: dict[str, DataFrame] = {}
    refused = None
    for name, rules in constraints.items():
        table = tables[name].withColumn("id", F.coalesce("id", F.lit(NO_ID)))
        rows = table.dropDuplicates(["id"])
        codes = [F.when(bad, F.lit(code)) for code, bad in rules.broken.items()]
        for i, (column, parent) in enumerate(rules.parents.items()):
            # Only ids travel to the parents, and only those without one come back.
            orphans = table.select("id", column).filter(F.col(column).isNotNull()).join(
                loaded[parent].select(F.col("id").alias(column)), column, "left_anti")
            rows = rows.join(orphans.groupBy("id").agg(F.collect_set(column).alias(f"_missing{i}")), "id", "left")
            codes.append(F.when(F.array_contains(f"_missing{i}", F.col(column)), F.lit(FOREIGN_KEY)))
        rows = rows.withColumn("id", F.nullif("id", F.lit(NO_ID)))
        rows = rows.withColumn("_codes", F.array_sort(F.array_distinct(F.array_compact(F.array(*codes)))) if codes else F.array().cast("array<string>"))
        if rules.unique is not None:
            rows = durable(rows.withColumn("_value", F.when(F.size("_codes") == 0, rules.unique)))
            # Only values that several rows share are looked up again.
            lowest = rows.filter("_value is not null").groupBy("_value").agg(F.min("id").alias("_lowest"), F.count(F.lit(1)).alias("_n"))
            rows = rows.join(lowest.filter("_n > 1"), "_value", "left").withColumn(
                "_codes", F.when(F.col("id") > F.col("_lowest"), F.array(F.lit(UNIQUE))).otherwise(F.col("_codes"))
            )
        rows = durable(rows.select(*tables[name].columns, "_codes"))
        loaded[name] = rows.filter(F.size("_codes") == 0).drop("_codes")
        bad = rows.filter(F.size("_codes") > 0).select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.array_join("_codes", ",").alias("sqlstates")
        )
        refused = bad if refused is None else refused.union(bad)
    return loaded, refused


LOAD_CONSTRAINED_TABLES_SQL = r"""
WITH u0 AS (SELECT *, CASE WHEN NOT regexp_full_match(phone, '\+?[1-9][0-9]{1,14}') THEN '23514' END AS c FROM shop_users),
u AS (SELECT id, coalesce(c, CASE WHEN id > min(id) FILTER (c IS NULL) OVER (PARTITION BY lower(email)) THEN '23505' END) AS s FROM u0),
p0 AS (SELECT *, CASE WHEN length(name) > 200 OR length(sku) > 50 THEN '22001' END AS c FROM products),
p AS (SELECT id, coalesce(c, CASE WHEN sku IS NOT NULL AND id > min(id) FILTER (c IS NULL) OVER (PARTITION BY sku) THEN '23505' END) AS s FROM p0),
uo AS (SELECT id FROM u WHERE s IS NULL), po AS (SELECT id FROM p WHERE s IS NULL),
o AS (SELECT id, CASE WHEN user_id NOT IN (FROM uo) THEN '23503' END AS s FROM shop_orders),
oo AS (SELECT id FROM o WHERE s IS NULL),
a AS (SELECT id, nullif(concat_ws(',', CASE WHEN user_id NOT IN (FROM uo) THEN '23503' END, CASE WHEN balance < 0 THEN '23514' END), '') AS s FROM accounts),
ao AS (SELECT id FROM a WHERE s IS NULL),
i AS (SELECT DISTINCT id, nullif(concat_ws(',', CASE WHEN order_id NOT IN (FROM oo) OR product_id NOT IN (FROM po) THEN '23503' END,
             CASE WHEN quantity <= 0 THEN '23514' END), '') AS s FROM order_items),
r AS (SELECT id, nullif(concat_ws(',', CASE WHEN user_id NOT IN (FROM uo) OR product_id NOT IN (FROM po) THEN '23503' END,
             CASE WHEN rating NOT BETWEEN 1 AND 5 THEN '23514' END), '') AS s FROM reviews),
t AS (SELECT id, nullif(concat_ws(',', CASE WHEN from_account_id NOT IN (FROM ao) OR to_account_id NOT IN (FROM ao) THEN '23503' END,
             CASE WHEN amount <= 0 OR from_account_id = to_account_id THEN '23514' END), '') AS s FROM transfers)
SELECT 'shop_users' AS table_name, id AS row_id, s AS sqlstates FROM u WHERE s IS NOT NULL
UNION ALL SELECT 'products', * FROM p WHERE s IS NOT NULL UNION ALL SELECT 'shop_orders', * FROM o WHERE s IS NOT NULL
UNION ALL SELECT 'accounts', * FROM a WHERE s IS NOT NULL UNION ALL SELECT 'order_items', * FROM i WHERE s IS NOT NULL
UNION ALL SELECT 'reviews', * FROM r WHERE s IS NOT NULL UNION ALL SELECT 'transfers', * FROM t WHERE s IS NOT NULL
"""
