"""Synthetic shop, sales-force and ledger tables of a given scale.

Every value is a function of ``(seed, table, row id, field)`` through
``xxhash64``, so a row does not depend on how ``spark.range`` splits the
ids: the same scale and seed give the same tables on any cluster. Facts fall
in the two years before ``as_of``. Sizes per unit of scale follow the
shop's growth; categories, organization units and employees are fixed.
User 1, product 1 and account 1 are hot keys, as in production data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import ntz
from shoplens.sources.tables import SCHEMAS

# Rows per unit of scale.
PER_UNIT = {
    "shop_users": 150_000,
    "products": 60_000,
    "shop_orders": 800_000,
    "order_items": 2_400_000,
    "reviews": 200_000,
    "sales_transactions": 400_000,
    "accounts": 150_000,
    "transfers": 400_000,
    "product_changes": 120_000,
}
FIXED = {"categories": 38, "org_units": 46, "employees": 400}

TIERS = ["BRONZE", "SILVER", "GOLD", "PLATINUM"]
ORDER_STATUSES = ["COMPLETED", "DELIVERED", "SHIPPED", "CONFIRMED", "PENDING", "CANCELLED"]
REGIONS = ["NORTHMARK", "EASTVALE", "WESTBURY", "CENTRAL PLAINS"]
CITIES = ["Northbridge", "Eastport", "Westfield", "Lakeside", "Hillcrest", "Riverton"]
SALE_STATUSES = ["COMPLETED", "COMPLETED", "COMPLETED", "CANCELLED", "REFUNDED", "PENDING"]
TRANSFER_STATUSES = ["COMPLETED", "COMPLETED", "COMPLETED", "FAILED", "PENDING", "DEADLOCK_VICTIM"]
ACCOUNT_TYPES = ["CHECKING", "SAVINGS", "CREDIT"]
CHANGE_OPS = ["INSERT", "UPDATE", "UPSERT", "DELETE"]
EMPLOYEE_STATUSES = ["ACTIVE", "ACTIVE", "ACTIVE", "INACTIVE", "ON_LEAVE"]


class _Rows:
    """Hash-derived column expressions for one table."""

    def __init__(self, seed: int, table: str):
        self.seed = seed
        self.table = table

    def h(self, field: str) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(self.table), F.col("id"), F.lit(field))

    def int_in(self, field: str, lo: int, hi: int) -> Column:
        return (F.lit(lo) + F.pmod(self.h(field), F.lit(hi - lo + 1))).cast("bigint")

    def unit(self, field: str) -> Column:
        return F.pmod(self.h(field), F.lit(1_000_000)).cast("double") / 1e6

    def pick(self, field: str, values: list[str]) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(self.h(field), F.lit(len(values))) + 1).cast("int"))

    def money(self, field: str, lo: int, hi: int) -> Column:
        return (self.int_in(field, lo * 100, hi * 100) / 100).cast("decimal(18,2)")

    def key(self, field: str, n: int, hot_share: float = 0.0) -> Column:
        """An id in 1..n; id 1 takes ``hot_share`` of the rows."""
        k = self.int_in(field, 1, max(n, 1))
        return F.when(self.unit(field + ":hot") < hot_share, F.lit(1).cast("bigint")).otherwise(k) if hot_share else k

    def time_before(self, field: str, as_of: dt.datetime, days: int) -> Column:
        secs = self.int_in(field, 1, days * 86400)
        start = ntz(as_of - dt.timedelta(days=days))
        return start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def _range(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)


def _typed(df: DataFrame, table: str) -> DataFrame:
    cols = [c.strip().split(" ", 1) for c in SCHEMAS[table].split(", ")]
    return df.select(*[F.col(name).cast(t).alias(name) for name, t in cols])


def generate_dataset(spark: SparkSession, scale: float, seed: int = 42, as_of: str = "2025-01-01",
                     partitions: int | None = None) -> dict[str, DataFrame]:
    """The shop tables at ``scale`` as lazy DataFrames with the declared schemas."""
    if scale <= 0:
        raise ValueError(f"scale must be positive: {scale}")
    now = dt.datetime.fromisoformat(as_of)
    n = {t: max(int(round(c * scale)), 1) for t, c in PER_UNIT.items()} | FIXED
    out: dict[str, DataFrame] = {}

    r = _Rows(seed, "shop_users")
    reg = r.time_before("registered", now, 730)
    out["shop_users"] = _range(spark, n["shop_users"], partitions).select(
        "id",
        F.format_string("User %d", "id").alias("name"),
        F.format_string("user%d@example.com", "id").alias("email"),
        F.format_string("First%d", "id").alias("first_name"),
        F.format_string("Last%d", "id").alias("last_name"),
        F.format_string("+1%010d", r.int_in("phone", 0, 9_999_999_999)).alias("phone"),
        r.pick("city", CITIES).alias("city"),
        r.pick("tier", TIERS).alias("customer_tier"),
        (r.unit("active") < 0.9).alias("is_active"),
        reg.alias("registration_date"),
        reg.alias("created_at"),
    )

    r = _Rows(seed, "categories")
    out["categories"] = _range(spark, n["categories"], partitions).select(
        "id",
        F.format_string("Category %d", "id").alias("name"),
        F.when(F.col("id") <= 6, F.lit(None)).otherwise(F.lit(1) + F.pmod(r.h("parent"), F.col("id") - 1)).alias(
            "parent_id"),
        F.lit(True).alias("is_active"),
    )

    r = _Rows(seed, "products")
    out["products"] = _range(spark, n["products"], partitions).select(
        "id",
        F.format_string("SKU-%08d", "id").alias("sku"),
        F.format_string("Product %d", "id").alias("name"),
        F.format_string("Description of product %d", "id").alias("description"),
        r.money("price", 1, 2000).alias("price"),
        r.int_in("category", 7, n["categories"]).alias("category_id"),
        r.int_in("stock", 0, 500).alias("stock_quantity"),
        r.time_before("created", now, 730).alias("created_at"),
    )

    r = _Rows(seed, "org_units")
    out["org_units"] = _range(spark, n["org_units"], partitions).select(
        "id",
        F.format_string("Unit %d", "id").alias("name"),
        F.when(F.col("id") == 1, "COMPANY").when(F.col("id") <= 4, "DIVISION").when(F.col("id") <= 14, "DEPARTMENT")
        .otherwise("OFFICE").alias("type"),
        F.when(F.col("id") == 1, F.lit(None)).when(F.col("id") <= 4, F.lit(1))
        .when(F.col("id") <= 14, F.lit(2) + F.pmod(r.h("parent"), F.lit(3)))
        .otherwise(F.lit(5) + F.pmod(r.h("parent"), F.lit(10))).alias("parent_id"),
        (r.unit("active") < 0.95).alias("is_active"),
    )

    r = _Rows(seed, "employees")
    out["employees"] = _range(spark, n["employees"], partitions).select(
        "id",
        F.format_string("Employee %d", "id").alias("name"),
        F.format_string("employee%d@example.com", "id").alias("email"),
        F.when(F.col("id") <= 10, F.lit(None)).otherwise(r.int_in("manager", 1, 10)).alias("manager_id"),
        F.when(F.col("id") <= 10, r.int_in("org", 1, 14)).otherwise(r.int_in("org", 15, n["org_units"])).alias(
            "organization_id"),
        F.when(F.col("id") <= 10, F.lit(None)).otherwise(r.pick("region", REGIONS)).alias("region"),
        r.pick("status", EMPLOYEE_STATUSES).alias("status"),
    )

    r = _Rows(seed, "shop_orders")
    created = r.time_before("created", now, 730)
    promo = r.unit("promo") < 0.2
    out["shop_orders"] = _range(spark, n["shop_orders"], partitions).select(
        "id",
        r.key("user", n["shop_users"], 0.03).alias("user_id"),
        r.money("total", 5, 5000).alias("total_amount"),
        r.pick("status", ORDER_STATUSES).alias("status"),
        r.pick("region", REGIONS).alias("region"),
        F.to_date(created).alias("order_date"),
        created.alias("created_at"),
        r.int_in("rep", 11, n["employees"]).alias("sales_rep_id"),
        F.when(promo, F.format_string("PROMO%02d", r.int_in("code", 1, 20))).alias("promo_code"),
        F.when(promo, r.money("discount", 1, 50)).alias("discount_applied"),
    )

    r = _Rows(seed, "order_items")
    out["order_items"] = _range(spark, n["order_items"], partitions).select(
        "id",
        r.int_in("order", 1, n["shop_orders"]).alias("order_id"),
        r.key("product", n["products"], 0.1).alias("product_id"),
        r.int_in("quantity", 1, 5).alias("quantity"),
        r.money("price", 1, 2000).alias("price"),
    )

    r = _Rows(seed, "reviews")
    out["reviews"] = _range(spark, n["reviews"], partitions).select(
        "id",
        r.key("user", n["shop_users"]).alias("user_id"),
        r.key("product", n["products"], 0.1).alias("product_id"),
        r.int_in("rating", 1, 5).alias("rating"),
        F.format_string("Review %d", "id").alias("review_text"),
        r.time_before("created", now, 730).alias("created_at"),
    )

    r = _Rows(seed, "sales_transactions")
    out["sales_transactions"] = _range(spark, n["sales_transactions"], partitions).select(
        "id",
        r.int_in("seller", 11, n["employees"]).alias("salesperson_id"),
        r.key("product", n["products"], 0.1).alias("product_id"),
        r.money("amount", 1, 5000).alias("amount"),
        r.int_in("quantity", 1, 10).alias("quantity"),
        F.to_date(r.time_before("sold", now, 730)).alias("sale_date"),
        r.pick("status", SALE_STATUSES).alias("status"),
    )

    r = _Rows(seed, "accounts")
    opening = r.money("opening", 0, 20000)
    out["accounts"] = _range(spark, n["accounts"], partitions).select(
        "id",
        r.key("user", n["shop_users"]).alias("user_id"),
        r.pick("type", ACCOUNT_TYPES).alias("account_type"),
        opening.alias("balance"),
        opening.alias("opening_balance"),
        (r.unit("active") < 0.95).alias("is_active"),
        r.time_before("created", now, 730).alias("created_at"),
    )

    r = _Rows(seed, "transfers")
    out["transfers"] = _range(spark, n["transfers"], partitions).select(
        "id",
        F.col("id").alias("seq"),
        r.key("from", n["accounts"], 0.05).alias("from_account_id"),
        r.key("to", n["accounts"]).alias("to_account_id"),
        r.money("amount", 1, 2000).alias("amount"),
        r.pick("status", TRANSFER_STATUSES).alias("status"),
        F.format_string("Transfer %d", "id").alias("description"),
        r.time_before("created", now, 730).alias("created_at"),
    )

    r = _Rows(seed, "product_changes")
    op = r.pick("op", CHANGE_OPS)
    by_id = op.isin("UPDATE", "DELETE")
    out["product_changes"] = _range(spark, n["product_changes"], partitions).select(
        F.col("id").alias("seq"),
        op.alias("op"),
        F.when(by_id, r.key("product", n["products"])).alias("product_id"),
        F.when(~by_id, F.format_string("SKU-%08d", r.int_in("sku", 1, 2 * n["products"]))).alias("sku"),
        F.when(op != "DELETE", F.format_string("Changed product %d", "id")).alias("name"),
        F.lit(None).cast("string").alias("description"),
        F.when(op != "DELETE", r.money("price", 1, 2000)).alias("price"),
        F.when(op != "DELETE", r.int_in("category", 7, n["categories"])).alias("category_id"),
        F.when(op != "DELETE", r.int_in("stock", 0, 500)).alias("stock_quantity"),
        r.time_before("changed", now, 730).alias("changed_at"),
    )
    return {t: _typed(df, t) for t, df in out.items()}


def write_dataset(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as Parquet under ``folder/<name>.parquet``."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
