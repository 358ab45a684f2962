"""Invariants: results do not depend on partitioning; money and stock are conserved and never overdrawn."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import inventory, ledger
from shoplens.plans import analytics
from shoplens.plans import catalog as catalog_jobs
from shoplens.plans import ledger as ledger_jobs
from shoplens.sources.tables import ShopTables

JOBS = {
    "abc_analysis": analytics.abc_analysis,
    "abc_xyz": analytics.abc_xyz,
    "seller_quartile": analytics.seller_quartile,
    "settle_transfers": ledger_jobs.settle_transfers,
    "catalog_apply_changes": catalog_jobs.catalog_apply_changes,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_for_any_partition_count(spark, sf001, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, JOBS[name](spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_settlement_conserves_money_and_never_overdraws(spark, sf001):
    t = ShopTables(spark, sf001)
    requests = t.transfers.filter(F.col("status") == "PENDING").select(
        "seq", "id", "from_account_id", "to_account_id", "amount", "created_at")
    result = ledger.settle_transfers(t.accounts, requests)
    before = t.accounts.agg(F.sum("balance")).first()[0]
    after = result.accounts.agg(F.sum("balance")).first()[0]
    assert before == after
    debited = result.log.groupBy(F.col("from_account_id").alias("id")).agg(F.sum("amount").alias("out"))
    start = t.accounts.select("id", F.col("balance").alias("start"))
    assert start.join(debited, "id").filter(F.col("out") > F.col("start")).count() == 0
    assert result.log.count() == result.outcomes.filter(F.col("outcome") == "COMPLETED").count()


def test_bookings_never_take_more_than_the_stock(spark, sf001):
    t = ShopTables(spark, sf001)
    bookings = t.order_items.dropDuplicates(["id"]).select(F.col("id").alias("item_id"), "product_id", "quantity")
    result = inventory.book_stock(t.products, bookings)
    new = result.products.select("id", F.col("stock_quantity").alias("after"))
    old = t.products.select("id", F.col("stock_quantity").alias("before"))
    both = old.join(new, "id")
    assert both.filter(F.col("after") > F.col("before")).count() == 0
    assert both.filter((F.col("before") >= 0) & (F.col("after") < 0)).count() == 0
    assert result.outcomes.filter(F.col("accepted") & (F.col("stock_after") < 0)).count() == 0
