"""Jobs for the customer, order and product reports and the keyed lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import lookups, orders, segments
from shoplens.sources.tables import ShopTables

AS_OF = "2025-01-01"


def customer_segments(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return segments.customer_segments(t.shop_users, t.shop_orders, as_of=AS_OF)


# Lookups -----------------------------------------------------------------


def list_users(spark: SparkSession, path: str) -> DataFrame:
    return lookups.list_users(ShopTables(spark, path).shop_users)


def users_by_id(spark: SparkSession, path: str) -> DataFrame:
    """Users who wrote a review, looked up by the reviews' user ids."""
    t = ShopTables(spark, path)
    return lookups.users_by_id(t.shop_users, t.reviews, key="user_id")


def users_by_email(spark: SparkSession, path: str) -> DataFrame:
    """Active users found by the emails of account holders."""
    t = ShopTables(spark, path)
    holders = t.shop_users.join(t.accounts.select(F.col("user_id").alias("id")), "id", "left_semi")
    return lookups.users_by_email(t.shop_users, holders.select("email").distinct())


def users_registered_after(spark: SparkSession, path: str) -> DataFrame:
    return lookups.users_registered_after(ShopTables(spark, path).shop_users, "2024-07-01")


def users_name_like(spark: SparkSession, path: str) -> DataFrame:
    return lookups.users_name_like(ShopTables(spark, path).shop_users, "a_e")


def count_users(spark: SparkSession, path: str) -> DataFrame:
    return lookups.count_users(ShopTables(spark, path).shop_users)


def user_orders_page(spark: SparkSession, path: str) -> DataFrame:
    return lookups.user_orders_page(ShopTables(spark, path).shop_orders, limit=10, offset=20)


def products_in_price_range(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return lookups.products_in_price_range(t.products, t.categories, 14, 100, 1000, 50)


def count_products_in_range(spark: SparkSession, path: str) -> DataFrame:
    return lookups.count_products_in_range(ShopTables(spark, path).products, 14, 100, 1000)


def search_products(spark: SparkSession, path: str) -> DataFrame:
    return lookups.search_products(ShopTables(spark, path).products)


def order_details(spark: SparkSession, path: str) -> DataFrame:
    """Details of every pending order."""
    t = ShopTables(spark, path)
    pending = t.shop_orders.filter(F.col("status") == "PENDING").select(F.col("id").alias("order_id"))
    return lookups.order_details(t.shop_orders, t.order_items, t.products, pending)


# Order reports -------------------------------------------------------------


def user_order_analytics(spark: SparkSession, path: str) -> DataFrame:
    return orders.user_order_analytics(ShopTables(spark, path).shop_orders)


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return orders.top_customers(ShopTables(spark, path).shop_orders, 100)


def monthly_order_stats(spark: SparkSession, path: str) -> DataFrame:
    return orders.monthly_order_stats(ShopTables(spark, path).shop_orders)


def users_with_total_above(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return orders.users_with_total_above(t.shop_orders, t.shop_users, 20000)


def users_with_order_count(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return orders.users_with_order_count(t.shop_orders, t.shop_users)


def top_selling_products(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return orders.top_selling_products(t.products, t.order_items, 100)


def city_top_buyers(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return orders.city_top_buyers(t.shop_users, t.shop_orders, "Northbridge", "2024-01-01", 3, 20, AS_OF)


def region_status_summary(spark: SparkSession, path: str) -> DataFrame:
    return orders.region_status_summary(ShopTables(spark, path).shop_orders)


def user_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Statistics for every user who holds an account."""
    t = ShopTables(spark, path)
    return orders.user_statistics(t.shop_orders, t.accounts, key="user_id")


def vip_customers(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return orders.vip_customers(t.shop_users, t.shop_orders, 3, 100)


def tier_activity(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return orders.tier_activity(t.shop_users, t.shop_orders, "GOLD", 3, AS_OF)


def upsell_candidates(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return orders.upsell_candidates(t.shop_users, t.shop_orders, "GOLD", 100)
