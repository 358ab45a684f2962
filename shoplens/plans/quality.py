"""Jobs for data quality, storage layout, file exchange and approximate dashboards.

Jobs that write take an optional target folder; without one they write to
a fresh folder below the session's shared checkpoint folder. Where a job
returns rows it reads them back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import loading, privacy, quality, sketches
from shoplens.plans.outputs import run_folder, write_frames
from shoplens.sources import files
from shoplens.sources.tables import TABLE_NAMES, ShopTables


def backfill_order_columns(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Orders with missing dates, statuses, totals and discounts filled; writes the table."""
    t = ShopTables(spark, path)
    target = f"{run_folder(spark, 'backfill_order_columns', out)}/shop_orders"
    quality.backfill_orders(t.shop_orders, t.order_items).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def constraint_audit(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every violation of the shop tables' declared constraints; writes the violation table."""
    t = ShopTables(spark, path)
    rules = quality.shop_rules(t.shop_users, t.products, t.shop_orders, t.order_items, t.reviews, t.accounts)
    target = f"{run_folder(spark, 'constraint_audit', out)}/violations"
    quality.check_constraints(rules).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def order_total_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """Orders whose stored total disagrees with the sum of their lines."""
    t = ShopTables(spark, path)
    return quality.order_total_mismatches(t.shop_orders, t.order_items)


def profile_tables(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return quality.profile_tables({name: t.table(name) for name in TABLE_NAMES})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The order lines, scanned with their declared schema."""
    return ShopTables(spark, path).order_items


def write_table(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the product change feed as a new table; one row with the rows written."""
    t = ShopTables(spark, path)
    target = f"{run_folder(spark, 'write_table', out)}/product_changes"
    n = files.write_table(t.product_changes, target)
    return spark.createDataFrame([(n,)], "rows_written bigint")


def export_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Export the customers to CSV; one row with the data rows exported."""
    t = ShopTables(spark, path)
    target = f"{run_folder(spark, 'export_csv', out)}/shop_users.csv"
    n = files.export_csv(t.shop_users, target)
    return spark.createDataFrame([(n,)], "rows_exported bigint")


def cluster_table(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Orders rewritten by month of creation, sorted by user and time; returns the stored rows."""
    t = ShopTables(spark, path)
    target = f"{run_folder(spark, 'cluster_table', out)}/shop_orders"
    files.cluster_table(t.shop_orders, target, "created_at", ["user_id", "created_at"], bloom=["user_id"])
    # Read with the schema that was written: a table without rows has no file to tell it.
    return spark.read.schema(t.shop_orders.schema).parquet(target).select(*t.shop_orders.columns)


def load_constrained_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the raw tables into tables that keep every constraint; writes them and returns the refused rows."""
    t = ShopTables(spark, path)
    constraints = loading.shop_constraints()
    loaded, refused = loading.load_constrained({name: t.table(name) for name in constraints}, constraints)
    paths = write_frames({**loaded, "refused": refused}, run_folder(spark, "load_constrained_tables", out))
    return spark.read.schema(refused.schema).parquet(paths["refused"])


def erase_customers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Erase the personal data of inactive customers; writes the new tables and returns what was done per user."""
    t = ShopTables(spark, path)
    requests = t.shop_users.filter("is_active = false").select("id")
    result = privacy.erase_customers(t.shop_users, t.reviews, t.accounts, t.transfers, requests)
    return spark.read.parquet(write_frames(result.frames(), run_folder(spark, "erase_customers", out))["outcomes"])


def interleave_products(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Products rewritten so that lookups by category, by price or by both read few files; returns the stored rows."""
    t = ShopTables(spark, path)
    target = f"{run_folder(spark, 'interleave_products', out)}/products"
    files.interleave_table(t.products, target, ["category_id", "price"])
    return spark.read.schema(t.products.schema).parquet(target)


def approx_distinct_buyers(spark: SparkSession, path: str) -> DataFrame:
    return sketches.approx_distinct_buyers(ShopTables(spark, path).shop_orders)


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(ShopTables(spark, path).shop_orders)


READ_TABLE_SQL = "SELECT id, order_id, product_id, quantity, price FROM order_items"
WRITE_TABLE_SQL = "SELECT count(*) AS rows_written FROM product_changes"
EXPORT_CSV_SQL = "SELECT count(*) AS rows_exported FROM shop_users"
CLUSTER_TABLE_SQL = "SELECT * FROM shop_orders"
INTERLEAVE_PRODUCTS_SQL = "SELECT * FROM products"
