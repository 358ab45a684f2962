"""Ad-hoc SQL over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.sql import run_sql as run_statement
from shoplens.sources.tables import ShopTables

# A caller's statement: orders and revenue per customer tier and order status
# since a date, with the date bound as a parameter.
TIER_STATUS_SINCE = """
SELECT u.customer_tier, o.status, count(*) AS orders, sum(o.total_amount) AS revenue
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
WHERE o.created_at >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY u.customer_tier, o.status
"""


def run_sql(spark: SparkSession, path: str, sql: str = TIER_STATUS_SINCE, args=None) -> DataFrame:
    """Run a SELECT statement with bound arguments over the shop tables under ``path``."""
    if args is None and sql is TIER_STATUS_SINCE:
        args = {"since": "2024-01-01 00:00:00"}
    return run_statement(spark, ShopTables(spark, path), sql, args)


RUN_SQL_SQL = """
SELECT u.customer_tier, o.status, count(*) AS orders, sum(o.total_amount) AS revenue
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
WHERE o.created_at >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY u.customer_tier, o.status
"""
