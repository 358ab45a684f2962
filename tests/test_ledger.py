"""Side effects of the money and stock jobs on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import catalog, inventory, ledger
from shoplens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 6, 1, 12, 0)


def _products(spark, rows):
    return spark.createDataFrame([(i, f"S{i}", f"p{i}", None, Decimal(price), 1, stock, T0) for i, price, stock in rows],
                                 SCHEMAS["products"])


def _accounts(spark, rows):
    return spark.createDataFrame([(i, u, "CHECKING", Decimal(b), Decimal(b), active, T0) for i, u, b, active in rows],
                                 SCHEMAS["accounts"])


def test_cancellation_restores_stock_refunds_and_logs(spark):
    orders = spark.createDataFrame([
        (10, 1, Decimal("30.00"), "PENDING", "R", None, T0, None, None, None),
        (11, 2, None, "PENDING", "R", None, T0, None, None, None),
        (12, 1, Decimal("9.00"), "CANCELLED", "R", None, T0, None, None, None),
    ], SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([
        (1, 10, 7, 2, Decimal("5.00")), (1, 10, 7, 2, Decimal("5.00")),  # a repeated copy counts once
        (2, 10, 8, 1, Decimal("20.00")), (3, 11, 7, 4, Decimal("1.00")),
    ], SCHEMAS["order_items"])
    products = _products(spark, [(7, "5.00", 1), (8, "20.00", None)])
    accounts = _accounts(spark, [(100, 1, "50.00", True), (101, 1, "0.00", True), (102, 2, "7.00", None)])
    requests = spark.createDataFrame([(1, 10), (2, 11), (3, 12), (4, 99), (5, 10)], "seq bigint, order_id bigint")
    res = ledger.cancel_orders(orders, lines, products, accounts, requests)
    got = {r.seq: (r.outcome, r.refund_account_id, r.refund_amount) for r in res.outcomes.collect()}
    assert got == {1: ("CANCELLED", 100, Decimal("30.00")), 2: ("REJECTED", None, None),
                   3: ("REJECTED", None, None), 4: ("REJECTED", None, None), 5: ("REJECTED", None, None)}
    assert {r.id: r.status for r in res.orders.collect()} == {10: "CANCELLED", 11: "PENDING", 12: "CANCELLED"}
    assert {r.id: r.stock_quantity for r in res.products.collect()} == {7: 3, 8: 1}
    assert {r.id: r.balance for r in res.accounts.collect()}[100] == Decimal("80.00")
    assert [(r.order_id, r.operation_type, r.amount) for r in res.log.collect()] == [(10, "ORDER_REFUND", Decimal("30.00"))]


def test_reservation_locks_only_committed_lines(spark):
    products = _products(spark, [(1, "1.00", 5), (2, "1.00", 1)])
    lines = spark.createDataFrame([(1, 1, 3), (1, 2, 1), (2, 1, 3), (2, 2, 1), (3, 1, 2)],
                                  "request_id bigint, product_id bigint, quantity int")
    res = inventory.reserve_inventory(products, lines)
    got = {r.request_id: (r.status, r.lines_fitting, r.committed) for r in res.outcomes.collect()}
    assert got == {1: ("SUCCESS", 2, True), 2: ("FAILED", 0, False), 3: ("SUCCESS", 1, True)}
    locks = sorted((r.request_id, r.product_id, r.quantity, r.lock_type) for r in res.extra["inventory_locks"].collect())
    assert locks == [(1, 1, 3, "RESERVATION"), (1, 2, 1, "RESERVATION"), (3, 1, 2, "RESERVATION")]
    assert {r.id: r.stock_quantity for r in res.products.collect()} == {1: 0, 2: 0}


def test_placed_orders_take_stock_and_funds_together(spark):
    products = _products(spark, [(1, "10.00", 2), (2, "4.00", 9)])
    accounts = _accounts(spark, [(50, 1, "30.00", True), (51, 2, "100.00", False)])
    requests = spark.createDataFrame(
        [(1, 1, 50, T0), (2, 1, 50, T0), (3, 2, 51, T0), (4, 1, None, T0), (5, 1, 50, T0)],
        "request_id bigint, user_id bigint, account_id bigint, created_at timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, 2), (2, 2, 3), (3, 2, 1), (4, 2, 1), (5, 2, 1), (5, 1, 1)],
                                  "request_id bigint, product_id bigint, quantity int")
    res = inventory.place_orders(products, accounts, requests, lines)
    got = {r.request_id: (r.outcome, r.reason, r.total_amount) for r in res.outcomes.collect()}
    # Request 1 takes both units of product 1 and 20.00 of the 30.00; request 2 then lacks funds (12.00 > 10.00).
    assert got == {1: ("CONFIRMED", None, Decimal("20.00")), 2: ("REJECTED", "INSUFFICIENT_FUNDS", None),
                   3: ("REJECTED", "ACCOUNT_INACTIVE", None), 4: ("REJECTED", "NO_ACCOUNT", None),
                   5: ("REJECTED", "OUT_OF_STOCK", None)}
    assert {r.id: r.stock_quantity for r in res.products.collect()} == {1: 0, 2: 9}
    assert {r.id: r.balance for r in res.extra["accounts"].collect()} == {50: Decimal("10.00"), 51: Decimal("100.00")}
    assert [(r.id, r.status, r.total_amount) for r in res.extra["orders"].collect()] == [(1, "CONFIRMED", Decimal("20.00"))]
    assert [(r.order_id, r.operation_type) for r in res.extra["log"].collect()] == [(1, "ORDER_PAYMENT")]


def test_idempotent_load_adds_nothing_the_second_time(spark):
    products = _products(spark, [(1, "1.00", 1)])
    inserts = spark.createDataFrame([
        (1, "INSERT", None, "S1", "dup", None, Decimal("1.00"), 1, 1, T0),
        (2, "INSERT", None, "NEW", "new", None, Decimal("2.00"), 1, None, T0),
        (3, "INSERT", None, None, "nosku", None, Decimal("3.00"), 1, 2, T0),
        (4, "INSERT", None, "NEW", "again", None, Decimal("2.50"), 1, 1, T0),
    ], SCHEMAS["product_changes"])
    first = catalog.insert_missing(products, inserts)
    assert sorted((r.seq, r.id) for r in first.outcomes.collect()) == [(2, 2), (3, 3)]
    second = catalog.insert_missing(first.table, inserts)
    assert second.outcomes.count() == 0
    assert second.table.count() == first.table.count() == 3
    assert first.table.filter(F.col("sku") == "NEW").first().stock_quantity == 0
