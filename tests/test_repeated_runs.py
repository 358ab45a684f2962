"""Jobs whose result must not change when they run again on what they wrote."""

import os

import pytest

from shoplens.operators import loading, privacy
from shoplens.sources.tables import ShopTables


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return ShopTables(spark, os.path.join(data_root, request.param))


def test_loading_loaded_tables_refuses_nothing(tables):
    constraints = loading.shop_constraints()
    raw = {name: tables.table(name) for name in constraints}
    loaded, refused = loading.load_constrained(raw, constraints)
    assert refused.count() > 0
    for name, rows in loaded.items():
        assert rows.count() + refused.filter(refused.table_name == name).count() == raw[name].select("id").distinct().count()
    again, none = loading.load_constrained(loaded, constraints)
    assert none.count() == 0 and all(again[n].count() == loaded[n].count() for n in loaded)


def test_erasing_again_changes_no_table(tables):
    requests = lambda users: users.filter("is_active = false").select("id")
    raw = (tables.shop_users, tables.reviews, tables.accounts, tables.transfers)
    first = privacy.erase_customers(*raw, requests(tables.shop_users))
    again = privacy.erase_customers(first.users, first.reviews, tables.accounts, first.transfers, requests(first.users))
    for table in ("users", "reviews", "transfers"):
        before, after = getattr(first, table), getattr(again, table)
        assert before.exceptAll(after).count() == 0 == after.exceptAll(before).count()
    assert first.users.count() == tables.shop_users.count() and first.transfers.count() == tables.transfers.count()
    assert again.outcomes.filter("reviews_cleared > 0 or transfers_cleared > 0").count() == 0
