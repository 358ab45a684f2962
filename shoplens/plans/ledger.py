"""Jobs over the money ledger and the stock: lookups, reconciliation and settlement.

Jobs that move money or stock write their new tables, outcomes and log
entries to a fresh run folder (see :mod:`shoplens.plans.outputs`) and return
the outcomes read back from what was written, so the returned rows are the
stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import inventory, ledger, logs, passthrough, statements
from shoplens.plans.outputs import run_folder, write_frames
from shoplens.sources.tables import ShopTables

AS_OF = "2025-01-01"


def _pending(t: ShopTables) -> DataFrame:
    return t.transfers.filter(F.col("status") == "PENDING")


def transfer_postings(spark: SparkSession, path: str) -> DataFrame:
    return ledger.transfer_postings(ShopTables(spark, path).transfers)


def count_postings_at_least(spark: SparkSession, path: str) -> DataFrame:
    return ledger.count_postings_at_least(ShopTables(spark, path).transfers, "1000.00")


def account_balances(spark: SparkSession, path: str) -> DataFrame:
    """Balances of the accounts that have a transfer request waiting to settle."""
    t = ShopTables(spark, path)
    senders = _pending(t).select(F.col("from_account_id").alias("account_id"))
    return ledger.account_balances(t.accounts, senders)


def transaction_history(spark: SparkSession, path: str) -> DataFrame:
    return ledger.transaction_history(ShopTables(spark, path).transfers, limit=100)


def reconcile_balances(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return ledger.reconcile_balances(t.accounts, t.transfers)


def account_statements(spark: SparkSession, path: str) -> DataFrame:
    t = ShopTables(spark, path)
    return statements.account_statements(t.accounts, t.transfers)


def incident_rate(spark: SparkSession, path: str) -> DataFrame:
    return logs.incident_rate(ShopTables(spark, path).transfers, as_of=AS_OF, hours=24)


def settle_transfers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Settle every pending transfer request; writes accounts, outcomes and the log."""
    t = ShopTables(spark, path)
    requests = _pending(t).select("seq", "id", "from_account_id", "to_account_id", "amount", "created_at")
    result = ledger.settle_transfers(t.accounts, requests)
    paths = write_frames(result.frames(), run_folder(spark, "settle_transfers", out))
    return spark.read.parquet(paths["outcomes"])


def cancel_orders(spark: SparkSession, path: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Cancel the orders named by ``requests`` (``seq, order_id``); writes orders, stock, accounts, log."""
    t = ShopTables(spark, path)
    result = ledger.cancel_orders(t.shop_orders, t.order_items, t.products, t.accounts, requests)
    paths = write_frames(result.frames(), run_folder(spark, "cancel_orders", out))
    return spark.read.parquet(paths["outcomes"]).select("order_id", "outcome", "refund_account_id", "refund_amount")


def book_stock(spark: SparkSession, path: str, bookings: DataFrame, out: str | None = None) -> DataFrame:
    """One-product bookings (``item_id, product_id, quantity``) in item order; writes the new stock."""
    t = ShopTables(spark, path)
    result = inventory.book_stock(t.products, bookings)
    paths = write_frames(result.frames(), run_folder(spark, "book_stock", out))
    return spark.read.parquet(paths["outcomes"])


def reserve_inventory(spark: SparkSession, path: str, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Basket reservations (``request_id, product_id, quantity`` lines); writes stock and locks."""
    t = ShopTables(spark, path)
    result = inventory.reserve_inventory(t.products, lines)
    paths = write_frames(result.frames(), run_folder(spark, "reserve_inventory", out))
    return spark.read.parquet(paths["outcomes"])


def place_orders(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Place the requested orders, all or nothing against stock and funds; writes orders, lines, stock, accounts."""
    t = ShopTables(spark, path)
    requests = t.order_requests.select(
        F.col("id").alias("request_id"), "user_id", "account_id", F.col("requested_at").alias("created_at"))
    lines = t.order_request_lines.dropDuplicates(["id"]).select("request_id", "product_id", "quantity")
    result = inventory.place_orders(t.products, t.accounts, requests, lines)
    paths = write_frames(result.frames(), run_folder(spark, "place_orders", out))
    return spark.read.parquet(paths["outcomes"])


def pass_through_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Transfers of which the receiver sent on at least 90% within a day."""
    return passthrough.pass_through_transfers(ShopTables(spark, path).transfers)
