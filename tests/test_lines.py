"""Order lines are dealt to tasks by their number, so no task holds more as the table grows."""

from pyspark.sql import functions as F

from shoplens.operators import base, hierarchy, lookups

LINES = "id", "id % 3000 as order_id", "id % 7 as product_id", "1 as quantity", "cast(2 as decimal(18,2)) as price"


def test_a_task_holds_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(base, "ROWS_PER_TASK", 500)
    lines = base.distinct_lines(spark.range(20_000).union(spark.range(100)).selectExpr(*LINES))
    sizes = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1000


def test_order_details_joins_lines_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(base, "ROWS_PER_TASK", 500)
    orders = spark.range(3000).selectExpr("id", "id as user_id", "cast(1 as decimal(18,2)) as total_amount", "'PENDING' as status")
    products = spark.range(7).selectExpr("id", "'p' as name", "'s' as sku", "1 as stock_quantity")
    found = lookups.order_details(orders, spark.range(20_000).selectExpr(*LINES), products, orders.selectExpr("id as order_id"))
    assert found.count() == 20_000
    assert max(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()) < 1000


def test_category_sales_are_computed_once(spark):
    categories = spark.createDataFrame([(1, "a", None, True), (2, "b", 1, True)], "id long, name string, parent_id long, is_active boolean")
    products = spark.range(7).selectExpr("id", "id % 2 + 1 as category_id")
    orders = spark.range(3000).selectExpr("id", "'COMPLETED' as status")
    tree = hierarchy.category_hierarchy(categories, products, spark.range(20_000).selectExpr(*LINES), orders)
    assert "quantity" not in tree._jdf.queryExecution().optimizedPlan().toString()  # only the finished sums are read again
    assert {r.category_id: int(r.revenue) for r in tree.collect()} == {1: 22858, 2: 17142}
