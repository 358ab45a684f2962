"""Jobs for the seller rankings and the product and category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity, cohorts, customers, facts, hierarchy, logs, products, promotions, reorder, sellers, timeseries
from shoplens.plans.outputs import run_folder, write_frames
from shoplens.sources.tables import ShopTables

AS_OF = "2025-01-01"


def seller_ranking(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return sellers.seller_ranking(t.employees, t.sales_transactions)


def top_sellers(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return sellers.top_sellers(t.employees, t.sales_transactions, 10)


def ranking_violations(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return sellers.ranking_violations(sellers.seller_ranking(t.employees, t.sales_transactions))


def seller_vs_region(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return sellers.seller_vs_region(t.employees, t.sales_transactions)


def seller_quartile(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return sellers.seller_quartile(t.employees, t.sales_transactions, 1)


def daily_running_totals(spark: SparkSession, path: str) -> DataFrame:
    return sellers.daily_running_totals(ShopTables(spark, path).sales_transactions, AS_OF, 30)


def abc_analysis(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return products.abc_analysis(t.products, t.order_items, t.shop_orders)


def abc_xyz(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return products.abc_xyz(t.order_items, t.shop_orders, AS_OF, 365)


def product_trends(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return products.product_trends(t.products, t.categories, t.order_items, t.shop_orders, AS_OF, 12)


def unsold_products(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return products.unsold_products(t.products, t.order_items, t.shop_orders, AS_OF, 90, include_new=False)


def category_growth(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return products.category_growth(t.products, t.categories, t.order_items, t.shop_orders, AS_OF, 3, 10)


def sales_by_dimension(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return products.sales_by_dimension(t.products, t.categories, t.order_items, t.shop_orders)


def anomalous_orders(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return products.anomalous_orders(t.shop_orders, t.order_items, t.products, t.categories, AS_OF, 6, 200)


def category_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return hierarchy.category_hierarchy(t.categories, t.products, t.order_items, t.shop_orders, max_depth=10)


def org_sales_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return hierarchy.org_sales_hierarchy(t.org_units, t.employees, t.shop_orders, AS_OF, 12, include_inactive=False)


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_retention(ShopTables(spark, path).shop_orders)


def cohort_ltv(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_ltv(ShopTables(spark, path).shop_orders, AS_OF, max_periods=12)


def sales_time_series(spark: SparkSession, path: str) -> DataFrame:
    return timeseries.sales_time_series(ShopTables(spark, path).shop_orders, "2024-01-01", "2024-12-31")


def sales_forecast(spark: SparkSession, path: str) -> DataFrame:
    return timeseries.sales_forecast(ShopTables(spark, path).shop_orders, AS_OF, 12, 6)


def sales_forecast_linear(spark: SparkSession, path: str) -> DataFrame:
    return timeseries.sales_forecast_linear(ShopTables(spark, path).shop_orders, AS_OF, 12, 6)


def sales_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return timeseries.sales_funnel(t.shop_users, t.shop_orders, "2024-01-01", "2024-12-31")


def user_activity(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return activity.user_activity(t.shop_orders, t.reviews, "2024-10-01", 20, AS_OF)


def stock_valuation(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return hierarchy.stock_valuation(t.categories, t.products)


def refund_rate_by_region(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return sellers.refund_rate_by_region(t.shop_orders, t.sales_transactions, t.employees)


def seller_commission(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return sellers.seller_commission(t.sales_transactions, t.employees)


def review_quality(spark: SparkSession, path: str) -> DataFrame:
    return products.review_quality(ShopTables(spark, path).reviews)


def slow_queries(spark: SparkSession, path: str) -> DataFrame:
    return logs.slow_queries(ShopTables(spark, path).query_log, min_ms=100, limit=20)


def blocking_pairs(spark: SparkSession, path: str) -> DataFrame:
    return logs.blocking_pairs(ShopTables(spark, path).lock_snapshots)


def recommended_products(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return products.recommended_products(t.products, t.order_items, limit=5)


def merge_customers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Customers merged by email; writes them, the map of ids and the tables with the ids that stay."""
    t = ShopTables(spark, path)
    merged = customers.merge_customers(t.shop_users, t.shop_orders, t.reviews, t.accounts)
    paths = write_frames(merged.frames(), run_folder(spark, "merge_customers", out))
    return spark.read.parquet(paths["customers"])


def sales_facts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The sound order lines, wide; all lines are written in one pass, in a folder per ``state``."""
    t = ShopTables(spark, path)
    lines = facts.sales_lines(t.order_items, t.shop_orders, t.shop_users, t.products, t.categories, t.employees)
    target = f"{run_folder(spark, 'sales_facts', out)}/lines"
    lines.write.partitionBy("state").parquet(target)
    # Read with the schema that was written: a table without rows has no file to tell it.
    return spark.read.schema(lines.schema).parquet(target).filter(F.col("state") == facts.SOUND).drop("state")


def sales_cube(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Subtotals of the wide sales table by month, region, root category and customer tier."""
    return facts.sales_cube(sales_facts(spark, path, out))


def promotion_results(spark: SparkSession, path: str) -> DataFrame:
    return promotions.promotion_results(ShopTables(spark, path).shop_orders)


def reorder_plan(spark: SparkSession, path: str) -> DataFrame:
    """January 2025's expected demand per product and what to reorder for it."""
    t = ShopTables(spark, path)
    return reorder.reorder_plan(t.products, t.order_items, t.shop_orders, month="2025-01-01")
