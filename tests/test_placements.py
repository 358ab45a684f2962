"""Requested orders placed in parallel equal a serial replay of the request queue."""

import os

import duckdb
import pytest

from shoplens.plans import ledger as jobs


def serial_placements(folder):
    con = duckdb.connect()

    def rows(sql, table):
        return con.execute(sql.replace("FROM t", f"FROM read_parquet('{folder}/{table}.parquet')")).fetchall()

    prices, stock = {}, {}
    for i, price, left in rows("SELECT id, price, coalesce(stock_quantity, 0) FROM t", "products"):
        prices[i], stock[i] = price, left
    accounts = {i: [user, active, left] for i, user, active, left in rows("SELECT id, user_id, is_active, balance FROM t", "accounts")}
    baskets, out = {}, {}
    for request, product, quantity in rows(
            "SELECT request_id, product_id, sum(quantity) FROM t GROUP BY ALL ORDER BY ALL", "order_request_lines"):
        baskets.setdefault(request, {})[product] = quantity
    for request, user, account in rows("SELECT id, user_id, account_id FROM t ORDER BY id", "order_requests"):
        basket = baskets.get(request, {})
        owner, active, left = accounts.get(account, (None, None, None))
        total = sum(prices.get(p, 0) * (q or 0) for p, q in basket.items())
        if not basket:
            reason = "NO_ITEMS"
        elif left is None:
            reason = "NO_ACCOUNT"
        elif owner != user:
            reason = "FOREIGN_ACCOUNT"
        elif not all(p in prices for p in basket):
            reason = "UNKNOWN_PRODUCT"
        elif not active:
            reason = "ACCOUNT_INACTIVE"
        elif not all(q is not None and 0 < q <= stock[p] for p, q in basket.items()):
            reason = "OUT_OF_STOCK"
        elif not 0 < total <= left:
            reason = "INSUFFICIENT_FUNDS"
        else:
            reason = None
            accounts[account][2] -= total
            for p, q in basket.items():
                stock[p] -= q
        out[request] = ("REJECTED", reason, None) if reason else ("CONFIRMED", None, total)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_placements_equal_serial_replay(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    got = {r.request_id: (r.outcome, r.reason, r.total_amount) for r in jobs.place_orders(spark, folder).collect()}
    assert got == serial_placements(folder)
    assert {outcome for outcome, _, _ in got.values()} == {"CONFIRMED", "REJECTED"}
